"""Detect and redact credentials, using a random forest to filter out false positives.

A deliberately permissive regex extracts candidates: whole PEM blocks, values of any length after a
name such as `password` or a URL's username, other assigned or quoted values of 8+ characters, and
tokens of 16+ characters. A forest trained on labelled findings then classifies each by its length,
character class transitions, dictionary coverage, document path and surrounding words. The forest is
compiled into a single SQL expression, so a scan needs no Python UDF and no shuffle.

A finding has a `value`, the text `before` and `after` it, and the `path` of its document.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    explode,
    expr,
    get,
    greatest,
    lit,
    log2,
    make_valid_utf8,
    octet_length,
    regexp_extract_all,
    sequence,
    split,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from tillroll.functions.keys import named
from tillroll.llm.columns import sanitize_text, unique_column_name
from tillroll.llm.gathering import filter_most_frequent
from tillroll.sources.scratch import materialize

REDACTED = "[SECRET]"

_CONTEXT_CHARS = 48
_NGRAM_LENGTH = 4

# Match a PEM block through its END line, whatever the body contains. If the block is truncated,
# match as far as the header lines, base64 and escaped line breaks continue.
_PEM_BOUNDARY = r"-----{} [A-Z0-9 ]{{0,20}}PRIVATE KEY(?: BLOCK)?-----"
_PEM_COMPLETE_BODY = rf"[^-]*+(?:-(?!----)[^-]*+)*+{_PEM_BOUNDARY.format('END')}"
_PEM_TRUNCATED_BODY = r"(?:[A-Za-z-]++: [^\n\\]*+|[A-Za-z0-9+/=]++|[\s\\])*+"
_PEM_BLOCK = (
    rf"{_PEM_BOUNDARY.format('BEGIN')}(?:{_PEM_COMPLETE_BODY}|{_PEM_TRUNCATED_BODY})"
)

# After a credential name or a URL's username, a value can have any length and any characters.
_PASSWORD_NAME = "(?i:password|passwd|passphrase|pwd|secret)"
_KEY_NAME = f"(?:{_PASSWORD_NAME}|(?i:token|key))"
_ASSIGNMENT_OPERATOR = r"[\x22\x27]? ?[=:] ?"
_URL_USER = r"://[^\s/:@]{0,64}:"
_CREDENTIAL_VALUE = "|".join(
    [
        *(
            rf"(?<={_KEY_NAME}{_ASSIGNMENT_OPERATOR}{quote})(?:[^{quote}\\\n]|\\.)++(?={quote})"
            for quote in "\"'"
        ),
        rf"(?<={_URL_USER})[^\s/]+(?=@[\w\[])",
        rf"""(?<={_PASSWORD_NAME}{_ASSIGNMENT_OPERATOR})[^\s"'=][^\s"']*+""",
    ]
)

_AFTER_OPERATOR = r"""(?:(?<=["'=:])|(?<=[=:] ))"""
_ASSIGNED_VALUE = r"""(?!//)[^\s"'`<>()\[\],;:=]{8,}+"""
_LONG_TOKEN = r"(?<![\w+/-])[\w+/-]{16,}+(?:\.[\w-]{16,}+){0,2}+"
_PADDING = r"""(?:={1,2}+(?=["']?(?:[^\w"']|$)))?+"""
_NOT_A_NAME = (
    rf"""(?!["']? ?[=:] ?["']?[^\s"']{{8}})(?!(?<={_KEY_NAME}){_ASSIGNMENT_OPERATOR})"""
)
_VALUE_END = _PADDING + _NOT_A_NAME
CANDIDATE_PATTERN = rf"{_PEM_BLOCK}|{_AFTER_OPERATOR}(?:{_CREDENTIAL_VALUE}|{_ASSIGNED_VALUE}{_VALUE_END})|{_LONG_TOKEN}{_VALUE_END}"

# Feature patterns: issuer key prefixes, and words and paths that suggest a secret or a non-secret.
_ISSUER_PREFIX = (
    r"^(A[KS]IA[A-Z0-9]{16}|gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|AIza"
    r"|eyJ[\w-]+\.|-----BEGIN)"
)
_SECRET_WORDS = "secret|token|passw|pwd|credential|auth|bearer|key"
_NON_SECRET_WORDS = (
    r"commit|sha\d|md5|hash|digest|checksum|etag|revision|version|uuid|(\b|_)id\b"
)
_PLACEHOLDER_WORDS = "example|sample|dummy|fake|placeholder|changeme|your|redacted|xxxx"
_DUMMY_VALUE = (
    r"^(\$|<.*>$|\{.*\}$|\*+$|(none|null|nil|true|false)\W?$|[a-z_.]+[(\[]\W*$)"
)
_NON_PRODUCTION_PATH = r"test|spec|fixture|example|sample|docs?/|readme|\.lock$|\.sum$"
_CONFIG_PATH = (
    r"\.env|config|settings|credential|secret|\.(ini|properties|ya?ml|toml|tf)$"
)


@dataclass(frozen=True)
class SecretScanner:
    """A trained scanner.

    `pieces` holds the dictionary's character 4-grams, and `trees` holds each decision tree as a SQL
    expression over a feature array `x`.
    """

    pieces: Sequence[str]
    trees: Sequence[str]

    def score(self, findings: DataFrame) -> DataFrame:
        """Add a `score` column: the fraction of trees that classify the finding as a secret."""
        features = expr(f"array(array({', '.join(_feature_expressions(self.pieces))}))")
        features_col = unique_column_name(findings, "_features")
        scores = expr(f"transform({features_col}, x -> {self._vote()})")
        return (
            findings.withColumn(features_col, features)
            .withColumn("score", scores[0])
            .drop(features_col)
        )

    def scan(
        self, docs: DataFrame, path: Column | None = None, threshold: float = 0.5
    ) -> DataFrame:
        """Return `docs` with `n_candidates`, the detected `secrets` and the `redacted` text.

        Each secret has a zero-based character offset `start`, a `length` and a `score` of at least
        `threshold`. Secrets are replaced by `[SECRET]` and the rest of the text is unchanged. A
        null text has no candidates and stays null, and a null path is treated as empty. Rows are
        scanned independently and in full, and duplicates are preserved. Existing columns with the
        same names as the output columns are replaced.
        """
        scanned_df, results = self._scanned(docs, path, threshold)
        input_columns = (
            _restore_column(docs, name)
            for name in docs.columns
            if name.lower() not in results
        )
        return scanned_df.select(
            *input_columns, *(value.alias(name) for name, value in results.items())
        )

    def redact(
        self, docs: DataFrame, path: Column | None = None, threshold: float = 0.5
    ) -> DataFrame:
        """Return `docs` with the same columns and `text` redacted as in `scan`."""
        scanned_df, results = self._scanned(docs, path, threshold)
        columns = [
            (
                results["redacted"].alias(name)
                if name.lower() == "text"
                else _restore_column(docs, name)
            )
            for name in docs.columns
        ]
        return scanned_df.select(columns)

    def _scanned(
        self, docs: DataFrame, path: Column | None, threshold: float
    ) -> tuple[DataFrame, dict[str, Column]]:
        df = docs.select(
            *(
                named(name).alias(f"column{index}")
                for index, name in enumerate(docs.columns)
            ),
            make_valid_utf8("text").alias("text"),
            sanitize_text(lit(None) if path is None else path).alias("path"),
        )
        candidates = regexp_extract_all(
            coalesce("text", lit("")), lit(CANDIDATE_PATTERN), 0
        )
        df = _with_materialized_column(df, "values", candidates)
        has_no_candidates = F.size("values") == 0
        gaps = when(has_no_candidates, array()).otherwise(
            split("text", CANDIDATE_PATTERN)
        )
        df = _with_materialized_column(df, "gaps", gaps)
        findings = f"""transform(values, (v, i) -> named_struct(
            'value', v,
            'before', right(gaps[i], {_CONTEXT_CHARS}),
            'after', left(gaps[i + 1], {_CONTEXT_CHARS}),
            'path', path))"""
        features = f"transform({findings}, f -> array({', '.join(_feature_expressions(self.pieces, 'f.'))}))"
        df = _with_materialized_column(
            df, "scores", expr(f"transform({features}, x -> {self._vote()})")
        )

        offset_deltas = expr(
            "transform(values, (v, i) -> char_length(gaps[i]) + char_length(v))"
        )
        df = _with_materialized_column(
            df, "ends", _prefix_sums(offset_deltas, F.size("values"))
        )
        spans = expr(
            """transform(values, (v, i) -> named_struct(
            'start', ends[i] - char_length(v), 'length', char_length(v), 'score', scores[i]))"""
        )
        redacted_parts = expr(f"""transform(gaps, (gap, i) -> concat(gap, case
            when i = size(values) then ''
            when scores[i] >= {float(threshold)!r}D then '{REDACTED}'
            else values[i] end))""")
        return df, {
            "n_candidates": F.size("values"),
            "secrets": F.filter(spans, lambda span: span["score"] >= threshold),
            "redacted": when(has_no_candidates, col("text")).otherwise(
                array_join(redacted_parts, "")
            ),
        }

    def _vote(self) -> str:
        return f"({' + '.join(self.trees)}) / {len(self.trees)}D"


def frequent_words(docs: DataFrame, most: int = 5_000) -> list[str]:
    """Return the ASCII alphabetic words among up to `most` frequent space-separated tokens."""
    words_df = docs.select(explode(split(sanitize_text("text"), " ")).alias("word"))
    counts_df = (
        words_df.where(octet_length("word").between(_NGRAM_LENGTH, 24))
        .groupBy("word")
        .count()
    )
    top_words = filter_most_frequent(materialize(counts_df), "count", most).collect()
    return sorted(
        {word.lower() for word, _ in top_words if word.isascii() and word.isalpha()}
    )


def train_scanner(
    findings: DataFrame,
    dictionary: Iterable[str],
    trees: int = 40,
    depth: int = 9,
    max_findings: int = 200_000,
    seed: int = 0,
) -> SecretScanner:
    """Train the random forest on findings labelled with `is_secret`.

    At most `max_findings` are used, sampled by hash. Unlabelled findings are skipped, and other
    nulls are treated as empty strings. With no labelled findings, the scanner classifies every
    candidate as a secret.
    """
    words = (word.lower() for word in dictionary)
    ngrams = {
        word[i : i + _NGRAM_LENGTH]
        for word in words
        for i in range(len(word) - _NGRAM_LENGTH + 1)
    }
    ngrams = sorted(ngram for ngram in ngrams if re.fullmatch("[a-z]+", ngram))
    text_columns = [
        sanitize_text(name).alias(name) for name in ("value", "before", "after", "path")
    ]
    labelled_df = findings.select(
        *text_columns, col("is_secret").cast("double").alias("label")
    ).dropna()
    # The limit also yields a single sorted partition, which makes training deterministic.
    labelled_df = labelled_df.orderBy(xxhash64(*labelled_df.columns), "label").limit(
        max_findings
    )
    features = {
        f"x{index}": expr(sql) for index, sql in enumerate(_feature_expressions(ngrams))
    }
    training_df = labelled_df.withColumns(features).select(*features, "label").persist()
    try:
        if training_df.isEmpty():
            return SecretScanner(ngrams, ["1"])
        assembler = VectorAssembler(inputCols=list(features), outputCol="features")
        forest = RandomForestClassifier(
            numTrees=trees, maxDepth=depth, featureSubsetStrategy="0.4", seed=seed
        ).fit(assembler.transform(training_df))
    finally:
        training_df.unpersist()
    tree_dumps = forest.toDebugString.split("Tree ")[1:]
    return SecretScanner(
        ngrams, [_tree_to_sql(iter(tree.splitlines()[1:])) for tree in tree_dumps]
    )


def _feature_expressions(ngrams: Sequence[str], prefix: str = "") -> list[str]:
    """Return one SQL expression of type double per feature, over the fields of a finding."""
    value, before, after, path = (
        f"{prefix}`{n}`" for n in ("value", "before", "after", "path")
    )
    length = f"greatest(char_length({value}), 1)"
    char_class_runs = f"regexp_count({value}, '[a-z]++|[A-Z]++|[0-9]++|[^a-zA-Z0-9]++')"
    value_ngrams = (
        f"regexp_extract_all(lower({value}), '(?=([a-z]{{{_NGRAM_LENGTH}}}))', 1)"
    )
    dictionary = ", ".join(f"'{ngram}'" for ngram in ngrams) or "''"
    known_ngram_count = (
        f"size(filter({value_ngrams}, piece -> piece in ({dictionary})))"
    )

    def char_fraction(char_class: str) -> str:
        return f"regexp_count({value}, '{char_class}') / {length}"

    def matches(text: str, pattern: str) -> str:
        return f"{text} rlike r'{pattern}'"

    # Restrict a keyword match to the last two words before the value, allowing for separators.
    near_value = r"[\w-]*\W{0,5}(\w+\W{1,5})?$"
    features = [
        length,
        f"({char_class_runs} - 1) / {length}",
        f"size(array_distinct(split({value}, ''))) / least({length}, 32)",
        *map(char_fraction, ("[0-9]", "[A-Z]", "[a-z]", "[^a-zA-Z0-9]")),
        matches(value, "^[0-9a-fA-F]++$"),
        matches(value, _ISSUER_PREFIX),
        f"{known_ngram_count} / greatest({length} - {_NGRAM_LENGTH - 1}, 1)",
        matches(value, rf"(?i){_PLACEHOLDER_WORDS}|{_DUMMY_VALUE}"),
        matches(path, f"(?i){_NON_PRODUCTION_PATH}"),
        matches(path, f"(?i){_CONFIG_PATH}"),
        matches(before, f"(?i)({_SECRET_WORDS}){near_value}"),
        matches(before, f"(?i)({_NON_SECRET_WORDS}){near_value}"),
        matches(before, r"[=:] ?[\x22\x27]?$"),
        matches(before, rf"{_PASSWORD_NAME}{_ASSIGNMENT_OPERATOR}[\x22\x27]?$"),
        f"{matches(before, f'{_URL_USER}$')} and {matches(after, '^@')}",
        matches(
            f"concat({before}, ' ', {after})",
            rf"(?i)\b({_PLACEHOLDER_WORDS})\b(?!\.\w)",
        ),
    ]
    return [f"cast({feature} as double)" for feature in features]


def _tree_to_sql(lines: Iterator[str]) -> str:
    """Convert one tree of MLlib's debug string to nested SQL conditionals that return 0 or 1."""
    line = next(lines).strip()
    if line.startswith("Predict:"):
        return "1" if float(line.removeprefix("Predict:")) else "0"
    feature, threshold = re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    left_branch = _tree_to_sql(lines)
    next(lines)
    return f"if(x[{feature}] <= {threshold}D, {left_branch}, {_tree_to_sql(lines)})"


def _restore_column(docs: DataFrame, name: str) -> Column:
    """Restore the original name of a `docs` column, which is aliased by position during a scan."""
    return col(f"column{docs.columns.index(name)}").alias(name)


def _with_materialized_column(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column through a generator so that it is evaluated once per row. A plain column would
    be inlined into the lambdas that use it and recomputed for every candidate.
    """
    return df.select("*", explode(array(value)).alias(name))


def _prefix_sums(values: Column, size: Column) -> Column:
    """Compute prefix sums in log2(size) doubling steps, since SQL arrays have no scan function."""
    exponents = sequence(lit(0), log2(greatest(size, lit(1))).cast("int"))
    strides = transform(exponents, lambda exponent: F.pow(lit(2), exponent).cast("int"))

    def add_shifted(sums: Column, stride: Column) -> Column:
        return transform(sums, lambda x, i: x + zeroifnull(get(sums, i - stride)))

    return aggregate(strides, values, add_shifted)
