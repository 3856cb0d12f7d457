import hashlib
import random
import re

import numpy as np
from odd_texts import ODD, clashing, documents, prose

from subfunnel.llm import personal_data as p
from subfunnel.llm import segments

EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
IP = r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"
CARD = r"[0-9]([\x20-]?[0-9])+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"


def plain_spans(text):
    out = [(*m.span(), 0) for m in re.finditer(EMAIL, text)]
    out += [(*m.span(), 1) for m in re.finditer(IP, text) if all(int(x) <= 255 for x in m[0].split("."))]
    for m in re.finditer(CARD, text):
        d = re.sub("[^0-9]", "", m[0])
        odd, even = d[-1::-2], d[-2::-2]
        if 12 <= len(d) <= 19 and (sum(map(int, odd)) + sum(sum(divmod(2 * int(x), 10)) for x in even)) % 10 == 0:
            out.append((*m.span(), 2))
    out += [(*m.span(), 3) for m in re.finditer(PHONE, text) if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
    return sorted(out, key=lambda s: (s[0], s[2]))


def texts():
    rng = random.Random(2)
    made = ["".join(rng.choices(alphabet, k=rng.randint(1, 60))) for alphabet in ["ab.@-_%1 ", "0123. -", "12.+() -@a", "0 1-2345"] for _ in range(500)]
    return made + ["a@b.c_d@e.f", "é1.2.3.4", "4111 1111 1111 1111 x" + "9" * 5000, "1.2.3.256 0001.2.3.4"]


def test_patterns_equal_plain_regular_expressions():
    for text in texts() + [t for t in ODD if t]:
        assert p.pattern_spans(text) == plain_spans(text), text


# All personal data below is made up for the test.
FOUND = {
    'so token = "2abc3ff2ca8fb1e4c565a0eb63815530a948bdde" it': ("secret", "2abc3ff2ca8fb1e4c565a0eb63815530a948bdde"),
    "please call (555) 123-4567 today": ("phone", "(555) 123-4567"),
    "write to anna [at] mail.example now": ("email", "anna [at] mail.example"),
    "paid by 4111.1111.1111.1111, thanks": ("card", "4111.1111.1111.1111"),
    'with password = "correcthorsebattery" in it': ("secret", "correcthorsebattery"),
    "set PASSWORD='correct-horse' first": ("secret", "correct-horse"),
}
CLEAN = ["Licensed under the Apache License, Version 2.0.", "it was 1984 and then 2025-01-31 or 12,500 km", "number 7536784127813051 4845168114407320 is none", "see chapter 3 of 12", "Licensed under CC BY-NC 4.0.", "the password is kept secret: nobody knows it", 'a token="" of love = "affection" and the key: "none"', "his secret garden has 12 trees"]


def test_the_model_adds_what_patterns_miss_and_leaves_clean_text():
    model = p.trained_model()
    for text, (kind, span) in FOUND.items():
        assert [(p.KINDS[k], text[a:b]) for a, b, k, _ in p.find_spans(text, model)] == [(kind, span)], text
    for text in CLEAN:
        assert p.find_spans(text, model) == [], text


def test_very_long_words_are_searched_too():
    # The secrets and the number are made up for the test.
    rng, model = random.Random(4), p.trained_model()
    key, token = "".join(rng.choices("0123456789abcdef", k=300)), "2abc3ff2ca8fb1e4c565a0eb63815530a948bdde"
    line = '{"name":"ka","town":"' + "lo" * 120 + f'","phone":"555-123-4567","note":"mi","token":"{token}","end":"un"}}'
    assert " " not in line
    for text, want in ((f'so token = "{key}" it', [("secret", key)]), (line, [("phone", "555-123-4567"), ("secret", token)])):
        assert [(p.KINDS[k], text[a:b]) for a, b, k, _ in p.find_spans(text, model)] == want
    for odd in ("(" * 300_000 + "1", "a" * 300_000 + "1b2", "1@" + "." * 300_000 + "@"):
        p.find_spans(odd, model)


def test_length_of_a_line_without_spaces_changes_nothing():
    # The secret and the number are made up for the test.
    model, token = p.trained_model(), "2abc3ff2ca8fb1e4c565a0eb63815530a948bdde"
    for town in ("lo", "lo" * 20, "lo" * 90, "lo" * 1000):
        for line in ('{"town":"%s","phone":"555-123-4567","token":"%s"}', "town=%s&phone=555-123-4567&token=%s", "%s;phone;555-123-4567;token='%s'"):
            text = line % (town, token)
            assert [(p.KINDS[k], text[a:b]) for a, b, k, _ in p.find_spans(text, model)] == [("phone", "555-123-4567"), ("secret", token)], text[:80]


def test_unseen_sentences_are_cut_right():
    model, right, total = p.trained_model(), 0, 0
    for sentence in p.training_sentences(300, seed=77):
        text, want = "", []
        for piece, kind in sentence:
            if kind:
                a = len(text) + piece.startswith('"')
                want.append((a, a + len(piece.strip('"')), kind - 1))
            text += piece + " "
        right += {s[:3] for s in p.find_spans(text, model)} >= set(want) and len(p.find_spans(text, model)) <= len(want) + 1
        total += 1
    assert right >= 0.93 * total, right / total


def test_best_cut_equals_trying_all_cuts():
    rng = np.random.default_rng(3)
    model, features = segments.Model(rng.normal(size=(3, 4)), rng.normal(size=(3, 3))), rng.normal(size=(6, 3, 4))

    def cuts(i):
        if i == 6:
            yield []
        for d in range(1, min(3, 6 - i) + 1):
            for kind in range(3) if d == 1 else (1, 2):
                yield from ([(i, i + d, kind), *rest] for rest in cuts(i + d))

    def score(cut):
        return sum(features[a, b - a - 1] @ model.features[k] + model.follows[cut[n - 1][2] if n else 0, k] for n, (a, b, k) in enumerate(cut))

    assert segments.best(model, features) == [s for s in max(cuts(0), key=score) if s[2]]


def test_documents_and_redaction(spark):
    rng = random.Random(0)
    all_texts = ODD + [prose(rng, 30) + t + " " + prose(rng, 5) for t in texts()[::40]] + list(FOUND) + CLEAN
    docs = clashing(documents(spark, all_texts), "spans", "start")
    rows = {r.doc_id: r.spans for r in p.find_personal_data(docs).collect()}
    for i, text in enumerate(all_texts):
        assert [(s.start, s.end, p.KINDS.index(s.kind)) for s in rows[i] if s.by_pattern] == plain_spans(text or "")
    clean = p.redact_documents(docs)
    assert clean.columns == docs.columns and clean.schema["n_chars"].dataType == docs.schema["n_chars"].dataType
    for r in clean.collect():
        assert (r.text is None) == (all_texts[r.doc_id] is None) and r.n_chars == (None if r.text is None else len(r.text))
        assert rows[r.doc_id] or r.text == all_texts[r.doc_id]
        assert not plain_spans(r.text or "") or rows[r.doc_id]
    assert p.find_personal_data(docs.where("false")).count() == 0


def test_query_digest(spark, tmp_path):
    text = "a@b.example and 1.2.3.4"
    documents(spark, [text, None]).write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r.doc_id: r for r in p.document_personal_data(spark, str(tmp_path)).collect()}
    assert rows[0].n_email == 1 and rows[0].n_ip == 1 and rows[0].spans == "email:0:11,ip:16:23"
    assert rows[0].base_sha256 == hashlib.sha256(b"email:0:11,ip:16:23").hexdigest()
    assert rows[1].spans == "" and rows[1].base_sha256 == hashlib.sha256(b"").hexdigest()
