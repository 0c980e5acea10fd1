"""Test secret scanning and redaction. All credentials in this file are fake."""

import random
import string

import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql.functions import avg, col, expr

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    get_executed_plan,
    generate_text,
)
from tillroll.llm import secret_scan
from tillroll.llm.secret_examples import generate_synthetic_findings
from tillroll.llm.secret_scan import frequent_words, train_scanner

DICTIONARY = sorted(set(generate_text(0, 2_000).split()))
FINDINGS_SCHEMA = (
    "value string, before string, after string, path string, is_secret boolean"
)


def random_string(alphabet, length):
    return "".join(random.Random(length).choices(alphabet, k=length))


HEX_TOKEN = random_string("0123456789abcdef", 40)
ALPHANUMERIC_TOKEN = random_string(string.ascii_letters + string.digits, 36)


def build_pem_block(label, headers="", line_break="\n"):
    lines = [
        f"-----BEGIN {label}-----",
        *headers.splitlines(),
        *[ALPHANUMERIC_TOKEN + "+/"] * 10,
        "=a1B2",
    ]
    return line_break.join([*lines, f"-----END {label}-----"])


ENCRYPTED_PEM_KEY = build_pem_block(
    "RSA PRIVATE KEY", f"Proc-Type: 4,ENCRYPTED\nDEK-Info: DES-CBC,{HEX_TOKEN}\n\n"
)
SECRET_CASES = [
    (
        '{"private_key": "',
        build_pem_block("PRIVATE KEY", line_break="\\n"),
        '\\n", "type": "robot"}',
    ),
    ("the key:\n", ENCRYPTED_PEM_KEY, "\nand so on"),
    ("cut off: ", ENCRYPTED_PEM_KEY.partition("-----END")[0], "[...]"),
    (
        "",
        build_pem_block("PGP PRIVATE KEY BLOCK", "Version: Made-Up v1.2 (test)\n\n"),
        "",
    ),
    ("see postgres://admin:", "Tr0ub4dor", "@db.internal:5432/shop"),
    ("REDIS=redis://:", "p@ss:w0rd", "@cache/0"),
    ('db_password = "', 'k9(Lm; 2\\"x,Qz]', '" # rotated'),
    ("password = ", "hunter2", "\n"),
    ("{'password': '", "x7!q", "'}"),
    ('the token = "', HEX_TOKEN, '" follows'),
    ("ÜBER TOKEN = '", HEX_TOKEN.upper(), "'!!"),
    ("🙂 see ", "AKIA" + random_string(string.ascii_uppercase + "234567", 16), " here"),
    ("login password=", HEX_TOKEN[:20], " then"),
    ('{"aws_secret_access_key": "', ALPHANUMERIC_TOKEN + "==", '"}'),
    ("Authorization: Bearer ", ALPHANUMERIC_TOKEN, "\n"),
    (
        "",
        f"-----BEGIN RSA PRIVATE KEY-----\n{ALPHANUMERIC_TOKEN}\n{ALPHANUMERIC_TOKEN}\n-----END RSA PRIVATE KEY-----",
        "\n",
    ),
]
NON_SECRET_CASES = [
    f"fixed in commit {HEX_TOKEN} last week",
    f'sha256 = "{HEX_TOKEN}"',
    "card 9807915762804490 was refused",
    'api_key = "your_api_key_here"',
    "password = None",
    "she had a secret: he never knew",
    "postgres://admin:${DB_PASSWORD}@db/shop",
    "an internationalisation of Thereinganderestioned words",
    "request_id: 123e4567-e89b-12d3-a456-426614174000",
]


@pytest.fixture(scope="module")
def scanner(spark):
    return train_scanner(generate_synthetic_findings(spark, DICTIONARY), DICTIONARY)


def test_redacts_secrets_and_ignores_false_positives(spark, scanner):
    texts = ["".join(parts) for parts in SECRET_CASES] + NON_SECRET_CASES
    scanned_df = scanner.scan(create_documents_df(spark, texts))
    rows_by_id = collect_by_id(scanned_df)
    for doc_id, (before, secret, after) in enumerate(SECRET_CASES):
        assert [span[:2] for span in rows_by_id[doc_id].secrets] == [
            (len(before), len(secret))
        ]
        assert rows_by_id[doc_id].redacted == f"{before}[SECRET]{after}"
    for doc_id, text in enumerate(NON_SECRET_CASES, len(SECRET_CASES)):
        assert rows_by_id[doc_id].n_candidates and rows_by_id[doc_id][-2:] == ([], text)
    assert not any(
        operator in get_executed_plan(scanned_df)
        for operator in ("Python", "Arrow", "Exchange", "UDF")
    )


def test_accuracy_on_held_out_findings(spark, scanner):
    scored_df = scanner.score(
        generate_synthetic_findings(spark, DICTIONARY, per_kind=60, seed=1)
    )
    is_correct = (col("score") >= 0.5) == col("is_secret")
    assert scored_df.agg(avg(is_correct.cast("int"))).first()[0] > 0.97


def test_compiled_forest_matches_fitted_tree_predictions(spark, monkeypatch):
    forests = []
    original_fit = RandomForestClassifier.fit
    monkeypatch.setattr(
        RandomForestClassifier,
        "fit",
        lambda *args: forests.append(original_fit(*args)) or forests[0],
    )
    scanner = train_scanner(
        generate_synthetic_findings(spark, DICTIONARY, per_kind=20), DICTIONARY, trees=5
    )
    features = expr(
        f"array({', '.join(secret_scan._feature_expressions(scanner.pieces))})"
    )
    held_out_df = scanner.score(
        generate_synthetic_findings(spark, DICTIONARY, per_kind=6, seed=1)
    )
    rows = held_out_df.select(features, "score").collect()
    trees = forests[0].trees
    for values, score in rows:
        assert score == sum(tree.predict(Vectors.dense(values)) for tree in trees) / 5
    assert len({score for _, score in rows}) > 2


def test_redacts_every_duplicate_row(spark, scanner):
    docs_df = create_documents_df(spark, [f"token={HEX_TOKEN}"] * 3, [1] * 3)
    assert scanner.redact(docs_df).collect() == [(1, "token=[SECRET]")] * 3


def test_file_path_affects_classification(spark, scanner):
    docs_df = create_documents_df(
        spark,
        [f'value = "{ALPHANUMERIC_TOKEN}"'] * 3,
        source=["app/.env", "yarn.lock", None],
    )
    rows_by_id = collect_by_id(scanner.scan(docs_df, col("source")))
    assert [len(rows_by_id[doc_id].secrets) for doc_id in range(3)] == [1, 0, 0]


def test_handles_edge_case_rows_and_long_text_with_many_candidates(spark, scanner):
    line = f'{generate_text(1, 20)} token = "{HEX_TOKEN}" {generate_text(2, 5)} commit {HEX_TOKEN}\n'
    texts = [*EDGE_CASE_TEXTS, line * 3_000]
    colliding_columns = dict.fromkeys(
        ("values", "path", "secrets", "column0"), ["clash"] * len(texts)
    )
    docs_df = create_documents_df(
        spark, texts, [None] * len(EDGE_CASE_TEXTS) + [1], **colliding_columns
    )
    redacted_df = scanner.redact(docs_df)
    assert redacted_df.columns == docs_df.columns
    expected = [*EDGE_CASE_TEXTS, line.replace(HEX_TOKEN, "[SECRET]", 1) * 3_000]
    assert [row[1:] for row in redacted_df.collect()] == [
        (text, *["clash"] * 4) for text in expected
    ]
    [(spans,)] = scanner.scan(docs_df.where("doc_id = 1")).select("secrets").collect()
    assert [span.start for span in spans] == list(
        range(line.index(HEX_TOKEN), len(texts[-1]), len(line))
    )


def test_forest_learns_from_labelled_findings(spark):
    findings = [
        (HEX_TOKEN, "commit ", None, None, True),
        (HEX_TOKEN, "token=", "", "", False),
    ] * 20
    scanner = train_scanner(
        spark.createDataFrame([*findings, (None,) * 5], FINDINGS_SCHEMA), [], trees=5
    )
    docs_df = create_documents_df(spark, [f"commit {HEX_TOKEN}", f"token={HEX_TOKEN}"])
    texts = [row.text for row in scanner.redact(docs_df).collect()]
    assert texts == ["commit [SECRET]", f"token={HEX_TOKEN}"]


def test_handles_empty_inputs(spark, scanner):
    assert frequent_words(create_documents_df(spark, [])) == []
    assert scanner.scan(create_documents_df(spark, [])).collect() == []
    untrained_scanner = train_scanner(spark.createDataFrame([], FINDINGS_SCHEMA), [])
    assert (
        untrained_scanner.redact(create_documents_df(spark, [f"commit {HEX_TOKEN}"]))
        .first()
        .text
        == "commit [SECRET]"
    )


def test_dictionary_contains_most_frequent_words(spark):
    docs_df = create_documents_df(
        spark, ["Often " * 3 + "rare seldom seldom " + "a1b2 to " * 4, None]
    )
    assert frequent_words(docs_df, most=3) == ["often", "seldom"]
