"""Synthetic labelled findings to bootstrap a secret scanner before any are labelled by hand.

No value is a real credential: each is generated at random in a format that issuers publish, or
built from dictionary words. Findings from real scans can be added with `unionByName`, or replace
these.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    get,
    initcap,
    inline,
    left,
    lit,
    pmod,
    sequence,
    split,
    struct,
    substr,
    transform,
    upper,
    when,
    xxhash64,
)

_HEX = "0123456789abcdef"
_ALPHANUMERIC = string.ascii_letters + string.digits
_BASE64 = _ALPHANUMERIC + "+/"

# Preceding context, file paths and sample values for the finding templates below.
_SECRET_NAMES = (
    "token",
    "api_key",
    "SECRET_KEY",
    "secret",
    "password",
    "DB_PASSWORD",
    "auth",
)
_PASSWORD_NAMES = ("password", "DB_PASSWORD", "passwd", "pwd", "passphrase", "secret")
_URL_PREFIXES = (
    "postgres://admin:",
    "https://user:",
    "redis://:",
    "mongodb+srv://app_rw:",
)
_NON_SECRET_NAMES = (
    "commit",
    "sha256",
    "md5",
    "checksum",
    "etag",
    "request_id",
    "version",
    "uuid",
)
_OTHER_NAMES = ("name", "title", "class", "href", "value", "data")
_ASSIGNMENT_OPERATORS = ("=", " = ", ' = "', ": ", '": "', "='")
_PLAIN_PATHS = ("", "web", "crawl/page.html", "src/main.py", "notes.txt")
_CONFIG_PATHS = (".env", "config/production.yml", "deploy/settings.py", "credentials")
_NON_PRODUCTION_PATHS = (
    "tests/test_login.py",
    "docs/setup.md",
    "examples/client.js",
    "yarn.lock",
)
_PLACEHOLDERS = (
    "your_api_key_here",
    "x" * 24,
    "changeme123",
    "${ACCESS_TOKEN}",
    "EXAMPLEKEY12345",
)
_DUMMY_VALUES = (
    "None",
    "null",
    "true",
    "****",
    "<password>",
    "${DB_PASSWORD}",
    "getpass()",
    "{pw}",
)
_PRIVATE_KEY_HEADERS = (
    "-----BEGIN PRIVATE KEY-----\n",
    "-----BEGIN PRIVATE KEY-----\\n",
    "-----BEGIN RSA PRIVATE KEY-----\nProc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,",
    "-----BEGIN PGP PRIVATE KEY BLOCK-----\nComment: an example of a header\n\n",
)
_COMMON_WORDS = (
    "request",
    "handler",
    "service",
    "public",
    "content",
    "default",
    "manager",
)


def generate_synthetic_findings(
    spark: SparkSession, dictionary: Sequence[str], per_kind: int = 150, seed: int = 0
) -> DataFrame:
    """Generate `per_kind` findings per kind of secret and false positive, labelled `is_secret`."""
    rng = _SeededSampler(seed)
    words = " ".join([*dictionary, *_COMMON_WORDS])

    def random_word() -> Column:
        return rng.element(split(lit(words), " "))

    def assignment_prefix(names: Sequence[str]) -> Column:
        return concat(prose, rng.one_of(*names), rng.one_of(*_ASSIGNMENT_OPERATORS))

    def randomize_case(text: Column) -> Column:
        return rng.one_of(text, text, initcap(text), upper(text))

    base_columns = {
        "prose": concat_ws(" ", random_word(), random_word(), lit("")),
        "compound": array_join(
            F.array(random_word(), random_word(), random_word()), ""
        ),
        "identifier": concat(
            random_word(),
            rng.one_of("_", "-", "/"),
            random_word(),
            lit("_"),
            random_word(),
        ),
        "single": random_word(),
        "digest": rng.text(_HEX, 16, 64),
        "opaque": rng.one_of(
            rng.text(_ALPHANUMERIC, 20, 48), rng.text(_BASE64, 32, 88)
        ),
    }
    prose, compound, identifier, word, digest, token = map(col, base_columns)
    digest = rng.one_of(digest, digest, upper(digest))
    issuer_token = rng.one_of(
        concat(lit("AKIA"), rng.text(string.ascii_uppercase + string.digits, 16, 16)),
        concat(lit("AKIA"), rng.text(string.ascii_uppercase + "234567", 16, 16)),
        concat(rng.one_of("ghp_", "glpat-", "xoxb-", "sk_live_", "AIza"), token),
        concat_ws(
            ".", concat(lit("eyJ"), rng.text(_ALPHANUMERIC, 30, 60)), token, token
        ),
    )
    pem_block = concat(rng.one_of(*_PRIVATE_KEY_HEADERS), rng.text(_BASE64, 64, 400))
    password = rng.one_of(
        rng.text(_ALPHANUMERIC + "!@#%*", 8, 20),
        rng.text(string.ascii_lowercase + string.digits, 10, 24),
        concat(initcap(word), rng.text(string.digits, 2, 4), rng.text("!@#%*", 1, 2)),
    )
    user_password = rng.one_of(
        rng.text(_ALPHANUMERIC + "!@#%*", 4, 7),
        concat(left(randomize_case(word), lit(5)), rng.text(string.digits, 1, 3)),
        rng.text(_ALPHANUMERIC + "()[];,:=<>&? " * 2, 8, 24),
    )
    number = rng.text(string.digits, 8, 20)
    uuid = concat_ws("-", *(rng.text(_HEX, size, size) for size in (8, 4, 4, 4, 12)))
    unknown_word = randomize_case(rng.text(string.ascii_lowercase, 16, 28))
    joined_words = randomize_case(rng.one_of(compound, identifier))

    secret_prefix = rng.one_of(
        *[assignment_prefix(_SECRET_NAMES)] * 7, "Authorization: Bearer "
    )
    password_prefix = assignment_prefix(_PASSWORD_NAMES)
    url_prefix = concat(rng.one_of(prose, "DATABASE_URL="), rng.one_of(*_URL_PREFIXES))
    host_prefix = concat(lit("@"), word, lit(".internal:"))
    port_and_path = concat(rng.text(string.digits, 2, 5), lit("/"), word)
    non_secret_prefix = rng.one_of(
        assignment_prefix(_NON_SECRET_NAMES), concat(prose, lit("commit "))
    )
    dummy_prefix = concat(lit("a dummy "), rng.one_of(*_SECRET_NAMES), lit("="))
    neutral_prefix = rng.one_of(prose, prose, assignment_prefix(_OTHER_NAMES))
    any_path = rng.one_of(
        *_PLAIN_PATHS, *_PLAIN_PATHS, *_CONFIG_PATHS, *_NON_PRODUCTION_PATHS
    )
    config_path = rng.one_of(*_CONFIG_PATHS)
    non_production_path = rng.one_of(*_NON_PRODUCTION_PATHS)
    non_config_path = rng.one_of(*_PLAIN_PATHS, *_NON_PRODUCTION_PATHS)
    random_value = rng.one_of(digest, token)

    templates = [
        (True, issuer_token, prose, any_path),
        (
            True,
            issuer_token,
            rng.one_of(neutral_prefix, secret_prefix, non_secret_prefix),
            any_path,
        ),
        (True, digest, secret_prefix, any_path),
        (True, rng.one_of(token, uuid), secret_prefix, any_path),
        (True, password, secret_prefix, any_path),
        (True, pem_block, rng.one_of(neutral_prefix, secret_prefix, ""), any_path),
        (True, user_password, password_prefix, any_path),
        (
            True,
            rng.one_of(password, user_password, randomize_case(word), digest),
            url_prefix,
            any_path,
        ),
        (True, token, assignment_prefix(_OTHER_NAMES), config_path),
        (False, joined_words, neutral_prefix, any_path),
        (False, rng.one_of(unknown_word, word), neutral_prefix, any_path),
        (
            False,
            rng.one_of(number, uuid),
            rng.one_of(neutral_prefix, non_secret_prefix),
            any_path,
        ),
        (False, random_value, non_secret_prefix, any_path),
        (False, random_value, neutral_prefix, non_config_path),
        (False, token, assignment_prefix(_OTHER_NAMES), non_config_path),
        (
            False,
            rng.one_of(port_and_path, user_password),
            rng.one_of(neutral_prefix, host_prefix),
            any_path,
        ),
        (
            False,
            rng.one_of(joined_words, word, rng.one_of(*_PLACEHOLDERS)),
            secret_prefix,
            any_path,
        ),
        (
            False,
            rng.one_of(*_DUMMY_VALUES),
            rng.one_of(password_prefix, url_prefix),
            any_path,
        ),
        (False, rng.text(string.ascii_lowercase, 1, 4), password_prefix, any_path),
        (False, random_value, dummy_prefix, non_production_path),
    ]
    findings = (
        struct(
            value.alias("value"),
            before.alias("before"),
            concat(when(before.contains("://"), "@").otherwise(" "), prose).alias(
                "after"
            ),
            path.alias("path"),
            lit(is_secret).alias("is_secret"),
        )
        for is_secret, value, before, path in templates
    )
    base_df = spark.range(per_kind, numPartitions=1).withColumns(base_columns)
    return base_df.select(inline(F.array(*findings)))


class _SeededSampler:
    """Builds random column expressions that are independent per `id` and reproducible."""

    def __init__(self, seed: int) -> None:
        self._numbers = count(seed << 16)

    def element(self, array: Column) -> Column:
        return get(array, self._below(F.size(array)))

    def one_of(self, *choices: Column | str) -> Column:
        return get(F.array(*map(lit, choices)), self._below(lit(len(choices))))

    def text(self, alphabet: str, min_length: int, max_length: int) -> Column:
        positions = sequence(
            lit(1), min_length + self._below(lit(max_length - min_length + 1))
        )

        def random_char(position: Column) -> Column:
            return substr(
                lit(alphabet), self._below(lit(len(alphabet)), position) + 1, lit(1)
            )

        return array_join(transform(positions, random_char), "")

    def _below(self, bound: Column, *salts: Column) -> Column:
        return pmod(xxhash64("id", lit(next(self._numbers)), *salts), bound).cast("int")
