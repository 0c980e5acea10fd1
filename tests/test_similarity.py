"""Test that all string pairs at edit distance 1 are found without shuffling a row per character."""

import random
from itertools import combinations, product
from string import ascii_lowercase

import pytest

from tests.support import assert_same_rows, make_records, settings
from tillroll.operators import similarity
from tillroll.operators.frames import create_small_df
from tillroll.operators.similarity import find_one_edit_pairs
from tillroll.operators.skew import HOT_KEY_ROWS_SETTING
from tillroll.reports.identity import similar_customer_pairs

SCHEMA = "place string, name string"


def is_within_one_edit(a, b):
    return any(
        a[:i] == b[:i] and a[i + skip_a :] == b[i + skip_b :]
        for i in range(len(a) + 1)
        for skip_a, skip_b in ((1, 1), (1, 0), (0, 1))
    )


def count_shuffled_rows(df):
    """Execute `df` and return the total shuffle records written. AQE must be disabled."""
    df.collect()
    nodes = [df._jdf.queryExecution().executedPlan()]
    total = 0
    for node in nodes:
        nodes += [node.children().apply(n) for n in range(node.children().size())]
        if node.nodeName() == "Exchange":
            total += node.metrics().apply("shuffleRecordsWritten").value()
    return total


@pytest.mark.parametrize(
    ("few_texts", "hot_rows"), [(999, 99_999), (20, 99_999), (20, 50)]
)
def test_pairs_match_brute_force_comparison(spark, monkeypatch, few_texts, hot_rows):
    monkeypatch.setattr(similarity, "_FEW_TEXTS", few_texts)
    names = sorted(
        "".join(letters) for n in range(6) for letters in product("aé𝄞", repeat=n)
    )
    names_by_place = {"large": names, "small": names[:30]}
    rows = [(place, name) for place in names_by_place for name in names_by_place[place]]
    rows += [(None, "a"), (None, "aa"), ("small", None), ("small", "a")]
    with settings(spark, {HOT_KEY_ROWS_SETTING: str(hot_rows)}):
        pairs_df = find_one_edit_pairs(
            create_small_df(spark, rows, SCHEMA), "place", "name"
        )
    assert pairs_df.columns == ["place", "text_a", "text_b"]
    all_pairs = [
        (place, a, b)
        for place in names_by_place
        for a, b in combinations(names_by_place[place], 2)
    ]
    assert_same_rows(
        pairs_df.collect(),
        [pair for pair in all_pairs if is_within_one_edit(*pair[1:])],
    )


@pytest.mark.parametrize(("hot_rows", "rows_per_text"), [(99_999, 1), (100, 4)])
def test_shuffled_row_count_is_bounded_for_long_strings(
    spark, monkeypatch, hot_rows, rows_per_text
):
    monkeypatch.setattr(similarity, "materialize", lambda df: df)
    rng = random.Random(0)
    rows = [("here", "".join(rng.choices(ascii_lowercase, k=30))) for _ in range(300)]
    conf = {HOT_KEY_ROWS_SETTING: str(hot_rows), "spark.sql.adaptive.enabled": "false"}
    with settings(spark, conf):
        pairs_df = find_one_edit_pairs(
            create_small_df(spark, rows, SCHEMA), "place", "name"
        )
        assert count_shuffled_rows(pairs_df) == rows_per_text * len(rows)


def test_customer_pairs_exclude_incomplete_accounts_and_preserve_duplicates(
    spark, shop_with
):
    # These accounts are synthetic test data.
    users = make_records(
        "user_id first_name last_name billing_postal_code",
        (1, "Ann", "Lee", "100"),
        (2, " ann", "LEE ", "100"),
        (3, "Anne", "Lee", "100"),
        (3, "Anne", "Lee", "100"),
        (None, "Ann", "Lee", "100"),
        (4, "Ann", None, "100"),
        (5, "Ann", " ", "100"),
        (6, "Ann", "Lee", None),
        (7, "Ann", "Lea", None),
    )
    pairs = similar_customer_pairs(spark, shop_with(shop_users=users)).collect()
    assert_same_rows(pairs, [(1, 2, 0), *[(1, 3, 1), (2, 3, 1)] * 2])
