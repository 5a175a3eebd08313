"""Tests for language identification: held-out accuracy and the effect of each signal when the text is ambiguous."""

import random

import pytest
from pyspark.sql import functions as F

from balancete.llm import queries
from balancete.llm.language import (
    extract_declared_language,
    identify_languages,
    train_language_model,
)
from tests.llm.corpus import documents, random_text, table, with_colliding_columns
from tests.support.compare import assert_rows_equal

# Two synthetic languages with disjoint alphabets, and one word that is equally common in both.
ENGLISH = random_text(random.Random(0), 500, "abcdef")
GERMAN = ENGLISH.translate(str.maketrans("abcdef", "uvwxyz"))
AMBIGUOUS_TEXT = "ok"


@pytest.fixture(scope="module")
def model(spark):
    training_rows = [
        ("en-GB", f"{ENGLISH} {AMBIGUOUS_TEXT}"),
        ("DE", f"{GERMAN} {AMBIGUOUS_TEXT}"),
        (None, "q"),
        ("??", "q"),
        ("fr", None),
    ]
    return train_language_model(
        table(spark, training_rows, lang="string", text="string")
    )


def test_accuracy_on_held_out_documents_and_sample_pages(spark, medium_dir):
    languages_df = queries.corpus_languages(spark, medium_dir)
    held_out_df = languages_df.join(
        queries.read_table(spark, medium_dir, "documents").where(queries.is_held_out()),
        "doc_id",
    )
    assert (
        held_out_df.agg(
            F.avg((F.col("language") == F.col("lang")).cast("int"))
        ).first()[0]
        >= 0.98
    )
    pages_pdf = languages_df.where("page_id IS NOT NULL").toPandas()
    assert len(pages_pdf) == queries.read_table(spark, medium_dir, "pages").count()
    assert (pages_pdf.text_language == pages_pdf.declared_lang).mean() >= 0.98


def test_each_signal_determines_language_when_others_are_uninformative(spark, model):
    cases = [
        (GERMAN * 300, "https://english.example.com/", "en", "de"),
        (AMBIGUOUS_TEXT, None, "de-AT", "de"),
        (AMBIGUOUS_TEXT, "https://new.example.de/", None, "de"),
        (AMBIGUOUS_TEXT, "HTTP://user@German.example.com:80/x", None, "de"),
        (AMBIGUOUS_TEXT, "https://english.example.com/", None, "en"),
        (AMBIGUOUS_TEXT, "https://unseen.shop.example/", None, "de"),
        (AMBIGUOUS_TEXT, "https://unseen.other.example/", "tlh", "en"),
        (None, None, "de", "de"),
        (None, None, None, "und"),
        ("", "no address", "", "und"),
        ("123 !?", None, None, "und"),
    ]
    text_by_host = {
        "german.example.com": GERMAN,
        "www.shop.example": GERMAN,
        "english.example.com": ENGLISH,
    }
    text_by_host |= {f"{name}.example": ENGLISH for name in "abc"}
    rows = [(doc_id, *case[:3]) for doc_id, case in enumerate(cases)]
    rows += [
        (None, text, f"https://{host}/", None) for host, text in text_by_host.items()
    ] * 20
    docs_df = table(
        spark, rows, doc_id="int64", text="string", url="string", declared_lang="string"
    )
    result = identify_languages(
        with_colliding_columns(docs_df, "host", "votes"), model, keep=["doc_id", "host"]
    ).collect()
    assert len(result) == len(rows) and {row.host for row in result} == {"mine"}
    assert all(
        0 <= row.confidence <= 1 and (row.confidence == 0) == (row.language == "und")
        for row in result
    )
    predictions = [
        (row.doc_id, row.language) for row in result if row.doc_id is not None
    ]
    assert_rows_equal(
        predictions, [(doc_id, case[3]) for doc_id, case in enumerate(cases)]
    )


def test_tie_resolves_to_first_language(spark, model):
    assert model.languages == ["de", "en"]
    assert identify_languages(
        documents(spark, [(1, AMBIGUOUS_TEXT)]), model
    ).collect() == [(1, "de", 0.5, "de")]


def test_extracts_declared_language_from_html(spark):
    expected_by_html = {
        "<HTML class=x LANG=pt-BR>": "pt-BR",
        "<html data-lang='de' xml:lang='fr'>": "fr",
        '<html><meta content="es" http-equiv="Content-Language">': "es",
        '<meta property="og:locale" content="it_IT"><p lang="de">': "it_IT",
        '<html lang="">': None,
        None: None,
    }
    result_df = table(spark, zip(expected_by_html), html="string").select(
        "html", extract_declared_language(F.col("html"))
    )
    assert dict(result_df.collect()) == expected_by_html


def test_handles_empty_inputs(spark, model):
    assert identify_languages(documents(spark, []), model).collect() == []
    untrained_model = train_language_model(
        table(spark, [], lang="string", text="string")
    )
    assert identify_languages(
        documents(spark, [(1, ENGLISH)]), untrained_model
    ).collect() == [(1, "und", 0.0, "und")]
