import re
from collections import Counter

from innsight.llm.jobs import line_quality
from innsight.llm.line_rules import clean_lines
from tests.llm.conftest import WORD, docs_of, prose


def plain_counts(text):
    text = text or ""
    found = WORD.findall(text)
    windows = Counter(zip(found, found[1:], found[2:]))
    repeated = {i + k for i, w in enumerate(zip(found, found[1:], found[2:])) if windows[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    failed = len(found) < 50 or 100 * len(repeated) > 50 * len(found)
    return (len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated), failed)


def check(docs, found):
    columns = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    expected = Counter((r.doc_id, *plain_counts(r.text)) for r in docs.collect())
    assert Counter((r.doc_id, *(r[c] for c in columns)) for r in found) == expected
    assert not any(r.kept and r.base_failed for r in found)


def test_counts_equal_a_plain_count(spark, sf_small, odd_dir, odd_docs, no_docs):
    for folder in (sf_small, odd_dir):
        check(spark.read.parquet(f"{folder}/documents.parquet"), line_quality(spark, folder).collect())
    check(odd_docs, clean_lines(odd_docs).collect())
    assert clean_lines(no_docs).count() == 0


def test_bad_lines_go_and_documents_that_lose_most_are_rejected(spark):
    good = "\n".join(prose(i, 30) + "." for i in range(3))
    menu = "Home | Products | About | Contact"
    notice = "Copyright 2020 by nobody, all rights reserved."
    rows = {r.doc_id: r for r in clean_lines(docs_of(spark, [
        good, f"{menu}\n{good}\n{notice}", good[:200] + ".\n" + "\n".join(prose(i, 30) for i in range(9, 14))])).collect()}
    assert rows[0].kept and rows[0].clean_text == good
    assert rows[1].kept and rows[1].clean_text == good and rows[1].n_failed_lines == 2
    assert not rows[2].kept and not rows[2].base_failed and rows[2].lost_share > 0.5
