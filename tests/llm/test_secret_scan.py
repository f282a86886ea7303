import hashlib
import random
import re
import time

from innsight.llm.jobs import secret_spans
from innsight.llm.secret_scan import find_secrets, randomness, spans_of
from tests.llm.conftest import docs_of, prose

PATTERNS = (  # kind, pattern, the group that counts and its least length
    ("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]+", 0, 24),
)


def plain_spans(text):
    found = [(m.start(), place, kind, m.end()) for place, (kind, pattern, group, least) in enumerate(PATTERNS)
             for m in re.finditer(pattern, text or "") if len(m[group]) >= least]
    return [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(found)]


def test_pattern_matches_equal_a_plain_search(spark, sf_small, odd_dir):
    for folder in (sf_small, odd_dir):
        expected = sorted(
            (str(r.doc_id), hashlib.sha256(",".join(plain_spans(r.text)).encode()).hexdigest())
            for r in spark.read.parquet(f"{folder}/documents.parquet").collect())
        rows = secret_spans(spark, folder).collect()
        assert sorted((str(r.doc_id), r.base_sha256) for r in rows) == expected
        for r in rows:
            known = [s for s in r.spans.split(",") if s and not s.startswith("random")]
            assert len(known) == r.n_assign + r.n_access + r.n_hex


def test_random_strings_are_found_and_long_words_are_not(spark):
    # made-up credentials: random letters that open nothing
    pick = random.Random(3)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    keys = ["".join(pick.choices(letters, k=48)) for _ in range(400)]
    words = ["_".join(prose(i, 8).split()) for i in range(60)]
    texts = [f"é {prose(i, 9)} {x} end" for i, x in enumerate(keys + words)]
    found = {r.doc_id: r.secrets for r in find_secrets(docs_of(spark, texts)).collect()}
    hits = [i for i in range(400) if any(texts[i][s.start: s.end] == keys[i] for s in found[i])]
    assert len(hits) >= 360
    assert sum(bool(found[i]) for i in range(400, 460)) <= 3
    assert randomness("a" * 40) == 0 and randomness("0123456789abcdef" * 3) < 0.01


def test_odd_rows(spark, odd_docs, no_docs):
    assert [r.secrets for r in find_secrets(odd_docs).collect()] == [[]] * odd_docs.count()
    assert find_secrets(no_docs).count() == 0


def test_a_long_text_full_of_secrets_takes_seconds():
    pick = random.Random(6)  # made-up hex strings that open nothing
    text = " ".join(f"{pick.getrandbits(120):030x} token={pick.getrandbits(60)}" for _ in range(40_000))
    began = time.process_time()
    assert len(spans_of(text, True)) >= 80_000
    assert time.process_time() - began < 20
