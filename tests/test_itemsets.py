import random
from collections import Counter
from itertools import combinations

from martwright.operators import itemsets


def test_frequent_itemsets_of_all_sizes_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(itemsets, "BLOCK_WORDS", 2)
    rng = random.Random(2)
    item_names = ["", "a", "A", "b", "c", "～", "\U0001f333"]
    baskets = (
        [rng.sample(item_names, rng.randrange(6)) for _ in range(150)]
        + [["rare", "a"]]
        + [item_names[:5]] * 6
    )
    support_counts = Counter(
        subset
        for basket in baskets
        for size in range(1, 7)
        for subset in combinations(sorted(basket), size)
    )
    itemsets_df = itemsets.frequent_itemsets(
        spark.createDataFrame(zip(baskets), "items array<string>").coalesce(1), 6
    )
    assert {tuple(items): count for items, count in itemsets_df.collect()} == {
        s: n for s, n in support_counts.items() if n >= 6
    }
