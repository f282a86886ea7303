import random
from collections import Counter

from innsight.llm.components import components
from innsight.llm.jobs import near_copies
from innsight.llm.near_copies import keep_one_of_each_group, near_copy_groups
from tests.llm.conftest import docs_of, prose, words


def shingle_set(text):
    found = words(text)
    return {tuple(found[i: i + 5]) for i in range(max(1, len(found) - 4))} if found else set()


def plain_groups(rows, percent=75):
    """(id, set size, least id of the group) of each row, from all pairs."""
    sets = [shingle_set(text) for _, text in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            both = len(a & sets[j])
            if both and 100 * both >= percent * (len(a) + len(sets[j]) - both) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {}
    for (key, _), g in zip(rows, group):
        if key is not None:
            least[g] = min(key, least.get(g, key))
    return Counter((key, len(s), least.get(g)) for (key, _), s, g in zip(rows, sets, group))


def check(docs, found):
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in found.collect()) == plain_groups(rows)


def test_groups_equal_a_comparison_of_all_pairs(spark, sf_small, odd_dir, odd_docs, no_docs):
    for folder in (sf_small, odd_dir):
        check(spark.read.parquet(f"{folder}/documents.parquet"), near_copies(spark, folder))
    check(odd_docs, near_copy_groups(odd_docs))
    assert near_copy_groups(no_docs).count() == 0


def test_chains_of_edits_at_every_size_and_near_the_threshold(spark):
    pick, texts = random.Random(5), []
    for family, size in enumerate((5, 6, 9, 20, 45, 130, 400, 700, 1100, 2300)):
        text = prose(family, size).split()
        for _ in range(14):
            texts.append(" ".join(text))
            text = list(text)
            for _ in range(pick.randint(0, max(1, size // 32))):
                text[pick.randrange(len(text))] = prose(pick.random(), 1)
            if len(text) > 12 and pick.random() < 0.3:
                text = text[: -max(1, len(text) // 12)]
    pick.shuffle(texts)
    check(docs_of(spark, texts), near_copy_groups(docs_of(spark, texts)))


def test_long_texts_that_contain_others(spark):
    texts = []
    for size in (520, 700, 1000, 1900, 4000):
        text = prose(size, size)
        texts += [text, *(f"{text} {prose(size + extra, size * extra // 100)}" for extra in (10, 32, 33, 34))]
    check(docs_of(spark, texts), near_copy_groups(docs_of(spark, texts)))


def test_one_of_each_group_stays(spark, odd_docs):
    text = prose(1, 90)
    docs = docs_of(spark, [text, text.upper(), text + " end", prose(2, 90), None, "", ""])
    assert sorted(r.doc_id for r in keep_one_of_each_group(docs).collect()) == [0, 3, 4, 5, 6]
    assert keep_one_of_each_group(odd_docs).columns == odd_docs.columns


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(100, 180)]
    star = [(7, i) for i in range(1000, 1300)]
    roots = {r.node: r.root for r in components(spark.createDataFrame([*chain, *star, (5, 5)], "a long, b long")).collect()}
    assert roots == {i: 100 for i in range(100, 181)} | {i: 7 for i in (7, *range(1000, 1300))}
