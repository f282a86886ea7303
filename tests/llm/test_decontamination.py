import random

import numpy as np

from innsight.llm.decontamination import Index, drop_contaminated, find_items
from tests.llm.conftest import docs_of, prose


def items_of(spark, texts):
    return spark.createDataFrame([(100 + i, t, "x") for i, t in enumerate(texts)], "item_id long, text string, score string")


def test_search_finds_what_scoring_every_item_finds():
    pick = random.Random(4)
    common = prose(0, 300).split()
    texts = [" ".join(pick.choices(common[: 20 + i % 280], k=pick.randint(4, 40))) for i in range(700)]
    index = Index.build(list(range(700)), texts)
    for least in (0.2, 0.4, 0.6, 0.9):
        for _ in range(25):
            terms = np.array(sorted(pick.sample(range(len(index.terms)), pick.randint(1, 90))))
            scores = np.zeros(700)
            for t in terms:
                scores[index.items[index.first[t]: index.first[t + 1]]] += index.weights[index.first[t]: index.first[t + 1]]
            assert sorted(i for i, _ in index.search(terms, least)) == np.flatnonzero(scores >= least - 1e-9).tolist()


def test_planted_items_are_found_wherever_they_stand(spark):
    items = [f"{prose(i, 18)}? {prose(500 + i, 6)}" for i in range(40)]
    texts = [f"{prose(900 + i, 37 * i)} {item.upper() if i % 2 else item} {prose(950 + i, 200)}" for i, item in enumerate(items)]
    questions = [f"{prose(700 + i, 90)} {item.split('?')[0]}? {prose(800 + i, 90)}" for i, item in enumerate(items)]
    docs = docs_of(spark, texts + questions + [None, "", "one"])
    found = find_items(docs, items_of(spark, [*items, None, "", " "])).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(i, 100 + i) for i in range(40)]
    assert sorted(r.doc_id for r in drop_contaminated(docs, items_of(spark, items)).collect()) == list(range(40, 83))


def test_odd_rows_and_an_empty_benchmark(spark, odd_docs, no_docs):
    items = items_of(spark, [prose(1, 20)])
    for docs, bench in ((odd_docs, items), (odd_docs, items.limit(0)), (no_docs, items)):
        kept = drop_contaminated(docs, bench)
        assert kept.columns == docs.columns and kept.count() == docs.count()
