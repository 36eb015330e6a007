"""Test cross-parsing against substring search, and language ID accuracy on held-out texts."""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql.functions import col

from roamlake.llm import queries
from roamlake.llm.language_id import (
    WINDOW_BYTES,
    SuffixAutomaton,
    LanguageIdentifier,
    train_language_identifier,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents, random_text

SYLLABLES = {
    "aa": "ka ri mo ten su la",
    "bb": "ka ro mi tan se lu",
    "cc": "жи ла ко ут",
}


def count_greedy_phrases(text: str, reference: bytes) -> int:
    data, phrase_count = text.lower().encode(), 0
    for start in range(0, len(data), WINDOW_BYTES):
        phrase = None
        for byte in re.sub(
            rb"[^a-z\x80-\xff]+", b" ", data[start : start + WINDOW_BYTES]
        ):
            if phrase is None or phrase + bytes([byte]) not in reference:
                phrase, phrase_count = b"", phrase_count + 1
            phrase += bytes([byte])
    return phrase_count


def test_phrase_counts_match_greedy_search():
    references = [
        f" {random_text(0, 300, syllables)} ".encode()
        for syllables in SYLLABLES.values()
    ]
    identifier = LanguageIdentifier(
        tuple(map(SuffixAutomaton.of, SYLLABLES, references))
    )
    texts = [
        random_text(n, 40 * n, parts)
        for n in range(1, 12, 5)
        for parts in SYLLABLES.values()
    ]
    texts += ["Kari,  12 mo!Ten", *EDGE_CASE_TEXTS[1:]]
    assert identifier.phrase_counts(pa.array(texts)).tolist() == [
        [count_greedy_phrases(text, reference) for reference in references]
        for text in texts
    ]


def predict_languages(spark, train_rows, texts):
    identifier = train_language_identifier(
        make_documents(spark, train_rows, ", lang STRING")
    )
    docs = make_documents(spark, list(enumerate(texts)))
    return [row[0] for row in docs.select(identifier.identify(col("text"))).collect()]


def test_predicts_from_full_text_and_marks_texts_without_letters_undetermined(spark):
    train_rows = [
        (n, random_text(n, 50, SYLLABLES[lang]), lang)
        for lang in SYLLABLES
        for n in range(20)
    ]
    train_rows += [train_rows[0]] * 50 + [
        (None, "123", "dd"),
        (1, None, "ee"),
        (2, "text", None),
    ]
    mostly_bb = f"{random_text(50, 2000, SYLLABLES['aa'])} {random_text(51, 30_000, SYLLABLES['bb'])}"
    texts = [
        *(random_text(99, 8, parts).upper() for parts in SYLLABLES.values()),
        mostly_bb,
    ]
    actual = predict_languages(spark, train_rows, [*texts, None, "", " 12 ?! 🙂"])
    assert [prediction.lang for prediction in actual] == [
        "aa",
        "bb",
        "cc",
        "bb",
        "und",
        "und",
        "und",
    ]
    assert [round(prediction.score) for prediction in actual] == [1, 1, 1, 1, 0, 0, 0]


def test_ties_are_broken_alphabetically(spark):
    (prediction,) = predict_languages(
        spark, [(1, "same words", "zz"), (2, "same words", "yy")], ["words"]
    )
    assert prediction[:2] == ("yy", 0.5)


def test_empty_tables(spark):
    assert predict_languages(spark, [], ["text"]) == [("und", 0.0, 0.0)]
    assert predict_languages(spark, [(1, "text", "aa")], []) == []


def test_held_out_accuracy(spark, sample_tables):
    predictions = queries.document_languages(spark, sample_tables).where("held_out")
    labelled = predictions.join(
        queries.load_table(spark, sample_tables), "doc_id"
    ).toPandas()
    assert (labelled.lang == labelled.lang_pred).mean() > 0.95
    assert labelled.score.between(0, 1).all()


def test_language_downsampling_is_independent_of_partitioning(spark):
    rows = [(n, random_text(n, 5), "aa" if n % 100 else "bb") for n in range(3000)]
    docs = make_documents(spark, rows, ", lang STRING")
    single_partition_model, multi_partition_model = (
        train_language_identifier(
            docs.repartition(num_partitions), docs_per_language=50
        )
        for num_partitions in (1, 23)
    )
    assert single_partition_model == multi_partition_model
    assert 50 * 10 < single_partition_model.automata[0].reference_bytes < 50 * 50
