import pickle
import re
from collections import Counter

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_by_id,
    create_documents_df,
    generate_text,
)
from tillroll.llm import language
from tillroll.llm.language import train_language_profiles

PROFILE_SIZE = 60


def build_ngram_profile(texts):
    counts = Counter()
    for word in re.findall(r"[^\W\d_]+", " ".join(texts).lower()):
        padded = f" {word} ".encode()
        counts.update(
            padded[i : i + n] for n in range(1, 6) for i in range(len(padded) - n + 1)
        )
    del counts[b" "]
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[
        :PROFILE_SIZE
    ]


def out_of_place_distance(doc_profile, lang_profile):
    return sum(
        abs(rank - lang_profile.index(g)) if g in lang_profile else PROFILE_SIZE
        for rank, g in enumerate(doc_profile)
    )


@pytest.fixture(scope="module")
def training():
    return [
        (generate_text(seed, 200, lang), lang)
        for lang in SYLLABLES
        for seed in range(3)
    ]


@pytest.fixture(scope="module")
def profiles(spark, training):
    texts, langs = zip(
        *training, (generate_text(9, 500, "de"), None), (None, "en"), ("", "de")
    )
    return train_language_profiles(
        create_documents_df(spark, texts, lang=langs), PROFILE_SIZE
    )


def identify_languages(spark, profiles, texts):
    docs = create_documents_df(spark, texts, score=["clash"] * len(texts))
    return collect_by_id(
        docs.select("doc_id", profiles.identify().alias("it")).select("doc_id", "it.*")
    )


def test_distances_match_reference_implementation(spark, training, profiles):
    reference_profiles = {
        lang: build_ngram_profile(t for t, label in training if label == lang)
        for lang in sorted(SYLLABLES)
    }
    cases = [
        (f"{generate_text(50, 30, lang).title()}, 42!", lang) for lang in SYLLABLES
    ]
    cases.append((generate_text(1, 60_000, "de"), "de"))
    predictions = identify_languages(spark, profiles, [text for text, _ in cases])
    for doc_id, (text, lang) in enumerate(cases):
        doc_profile = build_ngram_profile([text])
        expected_score = 1 - out_of_place_distance(
            doc_profile, reference_profiles[lang]
        ) / PROFILE_SIZE / len(doc_profile)
        assert predictions[doc_id][1:] == (lang, pytest.approx(expected_score))


def test_only_texts_without_letters_are_undetermined(spark, profiles):
    texts = [*EDGE_CASE_TEXTS, "123 !? ́ 🙂"]
    for doc_id, row in identify_languages(spark, profiles, texts).items():
        if any(map(str.isalpha, texts[doc_id] or "")):
            assert row.lang in SYLLABLES and 0 <= row.score <= 1
        else:
            assert row[1:] == ("und", 0)


def test_ties_break_alphabetically_by_language(spark):
    identical_profiles = train_language_profiles(
        create_documents_df(spark, ["same words"] * 2, lang=["zz", "aa"])
    )
    assert identify_languages(spark, identical_profiles, ["same words"])[0][1:] == (
        "aa",
        1,
    )


def test_duplicate_rows_each_contribute_to_profile(spark):
    def train_and_predict(num_copies):
        texts = ["xyz"] * num_copies + ["abc"] * 2 + ["xyq"]
        languages = ["a"] * (num_copies + 2) + ["b"]
        trained_profiles = train_language_profiles(
            create_documents_df(spark, texts, [1] * len(texts), lang=languages)
        )
        return identify_languages(spark, trained_profiles, ["xyz", "xyz"])

    baseline = train_and_predict(1)
    with_duplicates = train_and_predict(5)
    assert (
        with_duplicates[0][1:] == with_duplicates[1][1:]
        and with_duplicates[0].score > baseline[0].score
    )


def test_empty_tables(spark, profiles):
    empty_profiles = train_language_profiles(create_documents_df(spark, [], lang=[]))
    assert identify_languages(spark, empty_profiles, ["words"])[0][1:] == ("und", 0)
    assert identify_languages(spark, profiles, []) == {}


def test_rank_table_size_is_linear_in_total_profile_size():
    # Synthetic worst case for the rank table: 300 languages with no n-grams in common.
    profiles = {f"l{n}": range(1_000 * n + 1, 1_000 * n + 1_001) for n in range(300)}
    serialized_table = pickle.dumps(language._RankTable(profiles, 1_000))
    assert len(serialized_table) < 40 * 300 * 1_000
