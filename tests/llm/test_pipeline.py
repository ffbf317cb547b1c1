import pandas as pd
import pytest

import corpus_pipeline
from queuecast.llm.tables import COLUMNS
from queuecast.storage.scratch import materialize
from tests.helpers import values
from tests.llm.corpus import table

DOC_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CLEAN, COPY, LEAK, PRIVATE, LETTERLESS, MISSING, EMPTY, LONG = range(1000, 1008)


@pytest.fixture(scope="module")
def outputs(spark, sample_dir) -> list[dict]:
    """Return each stage's (doc_id, text, n_chars) rows for sample and synthetic documents. The email address is fake."""
    sample = pd.read_parquet(f"{sample_dir}/documents.parquet")
    words = pd.Series(" ".join(sample[sample["lang"] == "en"]["text"]).split())
    words = words[words.str.isalpha()]
    clean_text, leak_prefix, pii_prefix, null_id_text, long_text = (
        " ".join(words.sample(count, replace=True, random_state=count))
        for count in (200, 201, 202, 203, 30_000)
    )
    synthetic_docs = {
        CLEAN: clean_text,
        COPY: clean_text.replace(" ", "\n"),
        LEAK: f"{leak_prefix} {pd.read_parquet(f'{sample_dir}/benchmark.parquet')['text'][0]}",
        PRIVATE: f"{pii_prefix} ann@example.org",
        None: null_id_text,
        LETTERLESS: "1 2 3",
        MISSING: None,
        EMPTY: "",
        LONG: long_text,
    }
    rows = [
        (doc_id, text, None, None, None)
        for doc_id, text in [*synthetic_docs.items(), (CLEAN, clean_text)]
    ]
    docs_df = table(spark, [*sample.itertuples(index=False), *rows], DOC_SCHEMA)
    results = []
    for _, stage in corpus_pipeline.STAGES:
        docs_df = materialize(
            stage(
                spark, docs_df.selectExpr("*", "1 AS score", "2 AS shard"), sample_dir
            ),
            "stage",
        )
        assert docs_df.columns[:5] == COLUMNS["documents"]
        assert docs_df.columns[5:] == (
            ["epoch", "shard"] if stage is corpus_pipeline.mix else []
        )
        results.append(values(docs_df, "doc_id", "text", "n_chars"))
    return results


def test_each_stage_drops_expected_documents_and_keeps_clean_ones(outputs):
    language_filtered, deduplicated, decontaminated, redacted, mixed = (
        [doc_id for doc_id, _, _ in rows] for rows in outputs
    )
    assert (
        set(language_filtered) - set(range(1000))
        == {CLEAN, COPY, LEAK, PRIVATE, None, LONG}
        and len(language_filtered) > 200
    )
    assert set(deduplicated) - set(range(1000)) == {CLEAN, LEAK, PRIVATE, None, LONG}
    assert len(set(deduplicated)) == len(deduplicated)
    assert (
        set(decontaminated) - set(range(1000)) == {CLEAN, PRIVATE, None, LONG}
        and len(decontaminated) > 170
    )
    assert set(mixed) < set(redacted) == set(decontaminated) and len(set(mixed)) < len(
        mixed
    )


def test_redaction_changes_only_pii_and_propagates_to_mix_stage(outputs):
    before, after = (
        {doc_id: text for doc_id, text, _ in rows} for rows in outputs[2:4]
    )
    assert after[PRIVATE] == before[PRIVATE].replace("ann@example.org", "[EMAIL]")
    assert all(after[doc_id] == before[doc_id] for doc_id in (CLEAN, None, LONG))
    assert all(
        text == after[doc_id] and n_chars == len(text)
        for doc_id, text, n_chars in outputs[4]
    )


def test_empty_tables_pass_through_every_stage(spark, sample_dir, tmp_path):
    for name in ("documents", "benchmark"):
        spark.read.parquet(f"{sample_dir}/{name}.parquet").limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
