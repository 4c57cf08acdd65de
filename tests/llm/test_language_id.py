from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fluebook.llm import language_id, queries
from fluebook.llm.arrays import split_words
from fluebook.llm.language_id import (
    LanguageFilters,
    fit_language_filters,
    identify_languages,
)
from tests.helpers import create_df, collect_sorted_rows
from tests.llm.corpus import (
    create_docs_df,
    generate_edge_case_rows,
    collect_records,
    with_clashing_columns,
)

LABELLED_TEXT_SCHEMA = "text string, lang string"


def generate_language_text(language_seed: int, rng: Random, num_words: int) -> str:
    """Generate text in a synthetic language with a shared alphabet and its own set of syllables."""
    language_rng = Random(language_seed)
    syllables = [
        "".join(language_rng.choices("abcdefghijklmnopqrstuvwxyzéжλ", k=3))
        for _ in range(25)
    ]
    return " ".join("".join(rng.choices(syllables, k=2)) for _ in range(num_words))


def compute_ngram_masks(model: LanguageFilters, text: str) -> np.ndarray:
    return model.masks(language_id._hash_ngrams(split_words(pa.array([text])))[0])[:, 0]


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(0)
    rows = [
        (generate_language_text(i % 11, rng, 200), f"l{i % 11:02}") for i in range(55)
    ]
    rows += [
        (None, "l00"),
        ("", "no text"),
        ("words without a language", None),
        rows[0],
    ]
    return fit_language_filters(
        with_clashing_columns(create_df(spark, LABELLED_TEXT_SCHEMA, rows))
    )


def test_supports_more_than_eight_languages(spark, model):
    rng = Random(1)
    rows = [
        (generate_language_text(i % 11, rng, 4).upper(), f"l{i % 11:02}")
        for i in range(110)
    ]
    assert model.slots.shape[1] == 2 and len(model.languages) == 11
    for row in collect_records(
        identify_languages(model, create_df(spark, LABELLED_TEXT_SCHEMA, rows))
    ):
        assert row["lang_pred"] == row["lang"] and 0 < row["lang_score"] <= 1


def test_corrects_for_false_positives_of_saturated_filter(model):
    slots = model.slots.copy()
    rates = model.false_positive_rates.copy()
    slots[:, 0] |= np.random.default_rng(0).random(len(slots)) < 0.9
    rates[0] = (slots[:, 0] & 1).mean() ** 3
    rng = Random(2)
    texts = pa.array(
        [
            f"{generate_language_text(5, rng, 200)} {generate_language_text(seed, rng, 200)}"
            for seed in (90, 91)
        ]
    )
    assert LanguageFilters(model.languages, slots, rates).identify(texts)[
        "lang_pred"
    ].tolist() == [
        "l05",
        "l05",
    ]
    uncorrected = LanguageFilters(model.languages, slots, 0 * rates)
    assert uncorrected.identify(texts)["lang_pred"].tolist() == ["l00", "l00"]


def test_identifies_language_from_rare_training_word(spark):
    rows = [("cdcd", "first"), ("abab " * 100_000 + "xyz", "second")]
    model = fit_language_filters(create_df(spark, LABELLED_TEXT_SCHEMA, rows))
    assert set(compute_ngram_masks(model, "xyz")) == {0b10}
    assert model.identify(pa.array(["xyz"]))["lang_pred"].tolist() == ["second"]


def test_filter_size_scales_with_distinct_ngram_count(spark):
    # Synthetic words made of random Chinese characters.
    rng = Random(0)
    characters = [chr(code_point) for code_point in range(0x4E00, 0x5E00)]
    text = " ".join("".join(rng.choices(characters, k=6)) for _ in range(20_000))
    model = fit_language_filters(
        create_df(spark, LABELLED_TEXT_SCHEMA, [(text, "rich")])
    )
    assert compute_ngram_masks(model, text).all()
    assert len(model.slots) > 1 << 20 and model.false_positive_rates[0] < 0.031


def test_handles_edge_case_rows(spark, model):
    rows = generate_edge_case_rows() + [(20, "12 ½ !? ́ 🙂"), (21, "中")]
    predictions = collect_records(
        identify_languages(model, create_docs_df(spark, rows))
    )
    assert len(predictions) == len(rows)
    for row in predictions:
        if any(character.isalpha() for character in row["text"] or ""):
            assert row["lang_pred"] in model.languages and 0 < row["lang_score"] <= 1
        else:
            assert (row["lang_pred"], row["lang_score"]) == ("und", 0)
    assert [row["lang_pred"] for row in predictions if row["doc_id"] == 21] == ["l00"]


def test_handles_empty_tables(spark, model):
    assert collect_records(identify_languages(model, create_docs_df(spark, []))) == []
    untrained = fit_language_filters(create_df(spark, LABELLED_TEXT_SCHEMA, []))
    predictions_df = identify_languages(
        untrained, create_docs_df(spark, [(1, "words")])
    )
    assert collect_sorted_rows(predictions_df, "lang_pred", "lang_score") == [
        ("und", 0)
    ]


def test_query_is_accurate_on_held_out_documents(spark, sample_dir):
    labels = dict(
        collect_sorted_rows(
            pq.read_table(f"{sample_dir}/documents.parquet"), "doc_id", "lang"
        )
    )
    held_out_rows = collect_records(
        queries.document_languages(spark, sample_dir).filter("held_out")
    )
    assert (
        sum(row["lang_pred"] == labels[row["doc_id"]] for row in held_out_rows)
        > 0.97 * len(held_out_rows)
        > 0
    )
