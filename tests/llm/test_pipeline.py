"""Test that each stage affects only its target records. All text is synthetic, including the toxic word ``grob``."""

from random import Random

import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

import corpus_pipeline
from cupel.llm.queries import resolve_vocabulary_path
from cupel.storage.scratch import materialize
from tests.llm.support import EDGE_CASE_TEXTS, replace_random_words, prose
from tests.support import make_df, collect_sorted

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
CONFLICTING_COLUMNS = [
    "toxicity",
    "kept_text",
    "n_dropped",
    "dropped",
    "topic",
    "sampled",
    "probability",
]
FOOTER = "\nSubscribe to our newsletter"


def write_corpus(spark, output_dir, rows, labels):
    make_df(spark, COLUMNS, rows).write.parquet(f"{output_dir}/documents.parquet")
    make_df(spark, "doc_id long, toxic int", labels).write.parquet(
        f"{output_dir}/labels.parquet"
    )
    return spark.read.parquet(f"{output_dir}/documents.parquet")


def test_each_stage_affects_only_target_records_and_preserves_schema(spark, tmp_path):
    random = Random(13)
    words_by_id = {doc_id: prose(random, 200) for doc_id in range(400)}
    toxic_ids = set(range(0, 400, 10))
    for doc_id in toxic_ids:
        words_by_id[doc_id][5::40] = ["grob"] * 5
    duplicates = {
        500: words_by_id[1],
        501: replace_random_words(random, words_by_id[2], 0.005),
    }
    clean_texts = {
        doc_id: " ".join(words) for doc_id, words in (words_by_id | duplicates).items()
    } | dict(enumerate(EDGE_CASE_TEXTS, 600))
    clean_texts |= {
        None: "a document without an id",
        700: "long " * 500 + "x" * 200_000,
    }
    texts = {
        doc_id: text + FOOTER if doc_id in range(100, 150) else text
        for doc_id, text in clean_texts.items()
    }
    rows = [
        (
            doc_id,
            text,
            random.choice(["en", "en", "de", None]),
            random.choice("aab"),
            len(text or ""),
        )
        for doc_id, text in texts.items()
    ]
    docs = write_corpus(
        spark,
        tmp_path,
        [*rows, rows[3]],
        [(doc_id, int(doc_id in toxic_ids)) for doc_id in range(300)],
    )
    docs = docs.withColumns({name: lit("mine") for name in CONFLICTING_COLUMNS})

    outputs = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result_df = materialize(stage(spark, docs, str(tmp_path)))
        assert result_df.dtypes == docs.dtypes
        assert collect_sorted(result_df.select(CONFLICTING_COLUMNS).distinct()) == [
            ("mine",) * len(CONFLICTING_COLUMNS)
        ]
        assert result_df.filter("n_chars != length(text)").isEmpty()
        docs, outputs[name] = result_df, dict(
            collect_sorted(result_df, "doc_id", "text")
        )
    assert outputs["toxicity"] == {
        doc_id: text for doc_id, text in texts.items() if doc_id not in toxic_ids
    }
    assert outputs["line_dedup"] == {
        doc_id: clean_texts[doc_id] for doc_id in outputs["toxicity"]
    }
    assert (
        outputs["near_dedup"].keys() == outputs["line_dedup"].keys() - duplicates.keys()
    )
    assert outputs["source_mix"].items() < outputs["near_dedup"].items()
    assert (
        docs.count()
        == len(outputs["source_mix"])
        == pytest.approx(len(outputs["near_dedup"]) / 2, rel=0.2)
    )

    tokenizer = Tokenizer.from_file(resolve_vocabulary_path())
    tokenized_df = corpus_pipeline.tokenize(spark, docs, str(tmp_path))
    assert dict(
        collect_sorted(tokenized_df.filter("decodes_to_text"), "doc_id", "token_ids")
    ) == {
        doc_id: tokenizer.encode(text or "", add_special_tokens=False).ids
        for doc_id, text in outputs["source_mix"].items()
    }


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    write_corpus(spark, tmp_path, [], [])
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert "token_ids" in result_df.columns and result_df.count() == 0
