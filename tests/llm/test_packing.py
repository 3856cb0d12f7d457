"""Packing against the tokenizers library, and the packer alone on made-up lengths."""

import os
import random
from zlib import crc32

import numpy as np
from odd_texts import ODD, clashing, documents, prose
from tokenizers import Tokenizer

from subfunnel.llm import packing


def sequences_of(rows):
    out = {}
    for r in rows:
        out.setdefault(r.sequence_id, []).append(r)
    return [sorted(v, key=lambda r: r.offset) for v in out.values()]


def test_packer_keeps_every_id_and_pads_nothing():
    rng = random.Random(3)
    for most_open in (1, 2, 7):
        packer = packing.Packer(64, most_open)
        docs = [np.arange(k * 1000, k * 1000 + rng.choice([1, 5, 40, 63, 64, 65, 300])) for k in range(200)]
        found = []
        for k, ids in enumerate(docs):
            found += packer.place(packing.Piece(k, 0, ids, len(ids)))
            assert len(packer.open) <= most_open
        closed = len(found)
        found += packer.finish()
        sizes = [sum(len(p.ids) for p in s) for s in found]
        assert set(sizes[:closed]) == {64} and all(n & (n - 1) == 0 for n in sizes) and sizes.count(64) >= len(sizes) - 6
        pieces = sorted((p for s in found for p in s), key=lambda p: (p.doc_id, p.start))
        assert np.array_equal(np.concatenate([p.ids for p in pieces]), np.concatenate(docs))


def test_documents(spark):
    rng = random.Random(4)
    texts = [*ODD, "a<|endoftext|>b", *(prose(rng, rng.choice([3, 50, 400])) for _ in range(80)), prose(rng, 9000)]
    texts.append(texts[-2])
    docs = clashing(documents(spark, texts), "start", "token_ids").repartition(3)
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = packing.pack_documents(docs).collect()
    for k, text in enumerate(texts):
        want = library.encode(text or "", add_special_tokens=False).ids + [1]
        mine = sorted((r for r in rows if r.doc_id == k), key=lambda r: r.start)
        assert [r.start for r in mine] == [sum(len(r.token_ids) for r in mine[:i]) for i in range(len(mine))]
        assert [i for r in mine for i in r.token_ids] == want and {r.doc_tokens for r in mine} == {len(want)}
    for sequence in sequences_of(rows):
        assert [r.offset for r in sequence] == [sum(len(r.token_ids) for r in sequence[:i]) for i in range(len(sequence))]
        size = sum(len(r.token_ids) for r in sequence)
        assert size <= 2048 and size & (size - 1) == 0
    ids = {(r.doc_id, r.start): r.token_ids for r in rows}
    for r in packing.describe_pieces(packing.pack_documents(docs)).collect():
        assert r.ids_crc32 == crc32(np.array(ids[r.doc_id, r.start], "<u4")) and r.length == len(ids[r.doc_id, r.start])
    assert packing.pack_documents(docs.where("false")).count() == 0
