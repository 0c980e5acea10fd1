"""Test that PII masking is deterministic and leaks no data. All names and secrets are synthetic."""

import hmac
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from tests.support import collect_multiset
from tests.test_cli import run_cli
from tillroll.errors import JobError
from tillroll.jobs.masking import (
    PII_COLUMNS,
    mask_tables,
    masking_report,
    make_pseudonymizer,
)
from tillroll.sources.base import Frames
from tillroll.sources.folder import ParquetFolder
from tillroll.sources.layer import Layer

SECRET = b"made up for the tests"


def reference_pseudonym(text, secret=SECRET):
    normalized = text and text.strip(" ").lower()
    return normalized and hmac.new(secret, normalized.encode(), "sha256").hexdigest()


@pytest.mark.parametrize("secret", [SECRET, b"k" * 64, b"\xff" * 200])
def test_pseudonym_is_hmac_of_normalized_value(spark, secret, capsys):
    texts = [None, "", "  ", "Zoë", " ZOË ", "Zoe", "a\tb\n", "🙂" * 50_000]
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    masked_df = df.select(make_pseudonymizer(spark, secret)(col("text")))
    assert [row[0] for row in masked_df.collect()] == [
        reference_pseudonym(t, secret) for t in texts
    ]
    masked_df.explain("extended")
    assert "0x" not in capsys.readouterr().out


def test_masking_preserves_all_rows_and_non_pii_columns(spark, generated, tmp_path):
    (secret_file := tmp_path / "secret").write_bytes(SECRET + b"\n")
    target = tmp_path / "masked"
    assert (
        run_cli(
            "mask",
            "--source",
            generated,
            "--target",
            target,
            "--secret-file",
            secret_file,
        )
        == 0
    )

    source = ParquetFolder(spark, str(generated))
    masked_layer = Layer(spark, str(target))
    expected_report = Counter()
    for name, columns in PII_COLUMNS.items():
        source_df = source.read(name)
        expected = [
            {
                key: reference_pseudonym(value) if key in columns else value
                for key, value in row.items()
            }
            for row in source_df.toArrow().to_pylist()
        ]
        assert masked_layer.read(name).dtypes == source_df.dtypes
        assert collect_multiset(masked_layer.read(name)) == Counter(
            tuple(row.values()) for row in expected
        )
        report_columns = source_df.columns[0], *PII_COLUMNS["shop_users"]
        expected_report.update(
            (name, *map(row.get, report_columns)) for row in expected
        )
    assert {
        row[:2] + row[3:]: row[2] for row in masking_report(masked_layer).collect()
    } == expected_report


@pytest.mark.parametrize(
    ("secret", "column", "problem"),
    [
        (None, "name", "secret"),
        (SECRET, "phone", "b: missing"),
        (SECRET, "id", "b: non-text"),
    ],
)
def test_nothing_is_written_when_validation_fails(
    spark, store, secret, column, problem
):
    df = spark.range(1).withColumn("NAME", lit("Zoë"))
    target = store.layer("masked")
    pii_columns = {"a": ["name"], "b": [column]}
    with pytest.raises(JobError, match=problem):
        mask_tables(spark, Frames({"a": df, "b": df}), target, secret, pii_columns)
    assert target.tables() == []
