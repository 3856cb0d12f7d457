import hashlib
import os
import random

from odd_texts import ODD, clashing, documents, prose
from tokenizers import Tokenizer

from subfunnel.llm import bpe


def texts():
    rng = random.Random(9)
    out = list(ODD) + ["a<|endoftext|>b <|startoftext|> <|endoftext", "it's we'll 'S ''s 're", "ΑΣ ΌΣΟΣ İstanbul ẞ ﬁ é ́x", "\x1c a\x1db \x85   ​ c", "aaaaaaaaaaaaaaaaaaaaaaaaa bbbbb ababababab", "12345 ½ ² ٣ 漢字かな 한국어 🙂👍🏽", "�￾\U0010ffff"]
    for _ in range(300):
        out.append("".join(rng.choices("aeinorst'., \n-_éßñ0123456789ABCthing漢🙂", k=rng.randint(1, 200))))
    for _ in range(200):
        out.append("".join(chr(rng.choice([rng.randrange(32, 0x250), rng.randrange(0x250, 0xD800), rng.randrange(0xE000, 0x20000)])) for _ in range(30)))
    return out + [prose(rng, 5000), out[20]]


def test_equals_the_tokenizers_library():
    path = bpe.tokenizer_path()
    library, own = Tokenizer.from_file(path), bpe.encoder(path)
    for text in texts():
        want = library.encode(text or "", add_special_tokens=False).ids
        got = own.encode(text or "")
        assert got == want, repr(text)[:200]
        assert own.decode(got) == library.decode(want, skip_special_tokens=False)


def test_documents(spark):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    all_texts = texts()[:40]
    docs = clashing(documents(spark, all_texts), "token_ids", "n_tokens")
    ids = {r.doc_id: r.token_ids for r in bpe.encode_documents(docs).collect()}
    digests = {r.doc_id: r for r in bpe.round_trip_digests(docs).collect()}
    for i, text in enumerate(all_texts):
        want = library.encode(text or "", add_special_tokens=False).ids
        assert ids[i] == want and digests[i].n_tokens == len(want)
        assert digests[i].ids_sha256 == hashlib.sha256(" ".join(map(str, want)).encode()).hexdigest()
        assert digests[i].decoded_sha256 == hashlib.sha256(library.decode(want, skip_special_tokens=False).encode()).hexdigest()
    assert bpe.encode_documents(docs.where("false")).count() == 0
