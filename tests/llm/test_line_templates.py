from innsight.llm.line_templates import drop_recurring_lines
from tests.llm.conftest import docs_of, prose


def test_recurring_templates_go_and_copies_of_documents_stay(spark):
    passage = prose(99, 60)
    texts = [f"{prose(i, 50)}.\nPosted by user{i} at {i}:30 today\n{passage}\n{prose(1000 + i, 50)}." for i in range(8)]
    copied = f"{prose(50, 40)}.\n{prose(51, 40)}."
    found = {r.doc_id: r for r in drop_recurring_lines(docs_of(spark, texts + [copied, copied + " End"] * 4)).collect()}
    for i in range(8):
        assert found[i].text == f"{prose(i, 50)}.\n{prose(1000 + i, 50)}."
        assert found[i].dropped_lines == 2
    assert all(found[i].text in (copied, copied + " End") for i in range(8, 16))


def test_many_near_copies_do_not_shield_a_passage(spark):
    passage, copied = prose(99, 40), prose(5, 300).split()
    near = [" ".join([*copied[:i], f"edit{i}", *copied[i + 1:]]) for i in range(70)]
    texts = [f"{body}\n{passage}" for body in near + [prose(500 + i, 300) for i in range(30)]]
    found = drop_recurring_lines(docs_of(spark, texts)).collect()
    assert {r.doc_id: r.text for r in found} == {i: t.split("\n")[0] for i, t in enumerate(texts)}


def test_short_texts_that_mostly_consist_of_a_passage_lose_it(spark):
    passage = prose(99, 40)
    texts = [f"{prose(i, 20)}\n{passage}" for i in range(6)]
    assert [r.dropped_lines for r in drop_recurring_lines(docs_of(spark, texts)).collect()] == [1] * 6


def test_rows_of_numbers_recur_only_by_their_exact_text(spark):
    texts = [f"{prose(i, 60)}\n{i}1 {i}2 {i}3\n2024-01-0{i} {i}.5 kg {i}\n" + " ".join(f"{i}{k}" for k in range(20)) + "\n10 20 30"
             for i in range(1, 7)]
    found = {r.doc_id: r.text for r in drop_recurring_lines(docs_of(spark, texts)).collect()}
    assert found == {i: text.removesuffix("\n10 20 30") for i, text in enumerate(texts)}


def test_a_passage_inside_the_lines_of_two_texts_goes(spark):
    passage = " ".join(f"{prose(90 + i, n)}." for i, n in enumerate((9, 14, 5, 20, 3)))
    around = [(f"{prose(i, 30)}.", f"{prose(10 + i, 25 + i)}.") for i in range(2)]
    texts = [f"{prose(20 + i, 50)}\n  {a} {passage} {b}\nThe end." for i, (a, b) in enumerate(around)] + [f"{prose(30, 50)}.\n"]
    found = {r.doc_id: r for r in drop_recurring_lines(docs_of(spark, texts)).collect()}
    for i, (a, b) in enumerate(around):
        assert found[i].text == f"{prose(20 + i, 50)}\n  {a} {b}\nThe end."
        assert found[i].dropped_lines == 1
    assert (found[2].text, found[2].dropped_lines) == (texts[2], 0)


def test_a_field_of_several_words_is_generalised(spark):
    head, tail = prose(1, 3), prose(2, 20)
    texts = [f"{prose(10 + i, 60)}\n{head} {prose(90 + i, 5)} {tail}" for i in range(6)]
    assert [r.dropped_lines for r in drop_recurring_lines(docs_of(spark, texts)).collect()] == [1] * 6


def test_odd_rows_pass_through(spark, odd_docs, no_docs):
    found = drop_recurring_lines(odd_docs)
    assert sorted(map(str, found.select(*odd_docs.columns).collect())) == sorted(map(str, odd_docs.collect()))
    assert drop_recurring_lines(no_docs).count() == 0
