"""The insults in this module are nonsense words used as synthetic test data."""

import random
import zlib
from collections import Counter

from lotbook.llm.toxicity import (
    calibrate,
    classify_toxicity,
    run_toxicity,
    score_toxicity,
    train_dictionaries,
)
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, documents, generate_prose
from tests.support import collect_dicts, collect_tuples

INSULTS = "zwibbelkopf", "grumpwozzle", "flarbnitz", "snorkwad", "vexblight"


def text_of(doc_id: int) -> str:
    """Generate up to a few hundred words of text, making every fifth document toxic by inserting three insults."""
    rng = random.Random(doc_id)
    words = generate_prose(doc_id, 40 + doc_id % 300).split()
    for insult in rng.sample(INSULTS, 3 * (doc_id % 5 == 0)):
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words)


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


def test_model_detects_insults_in_unseen_texts_of_any_length(spark):
    docs_df = documents(spark, [(doc_id, text_of(doc_id)) for doc_id in range(400)])
    labels_df = labels(
        spark,
        [
            *((doc_id, int(doc_id % 5 == 0)) for doc_id in range(400)),
            (0, 0),
            (1, None),
            (None, 1),
        ],
    )
    dictionaries = train_dictionaries(docs_df, labels_df, sample_per_class=150)
    weights = calibrate(
        docs_df.select("doc_id", dictionaries.evidence_column(spark).alias("evidence")),
        labels_df,
    )

    insults = " ".join(INSULTS[:3])
    toxic_rows = [
        (1, f"{LONG_TEXT} {insults}"),
        (2, insults.upper()),
        (3, text_of(1000)),
    ]
    scored = collect_dicts(
        score_toxicity(
            documents(spark, [*toxic_rows, *EDGE_CASE_ROWS]), dictionaries, weights
        )
    )
    assert Counter((row["doc_id"], row["predicted"]) for row in scored) == Counter(
        [
            *((doc_id, 1) for doc_id, _ in toxic_rows),
            *((doc_id, 0) for doc_id, _ in EDGE_CASE_ROWS),
        ]
    )
    assert all(0 <= row["score"] <= bool(row["text"]) for row in scored)


def test_predicts_held_out_labels_without_leakage(spark, tmp_path):
    def is_held_out(doc_id: int) -> bool:
        return zlib.crc32(str(doc_id).encode()) % 5 == 0

    def run_scoring(flip_held_out: bool) -> list[tuple]:
        data_dir = tmp_path / str(flip_held_out)
        documents(spark, enumerate(map(text_of, range(500)))).write.parquet(
            f"{data_dir}/documents.parquet"
        )
        label_rows = [
            (doc_id, int((doc_id % 5 == 0) != (flip_held_out and is_held_out(doc_id))))
            for doc_id in range(500)
        ]
        labels(spark, label_rows).write.parquet(f"{data_dir}/labels.parquet")
        return sorted(collect_tuples(run_toxicity(spark, str(data_dir))))

    results = run_scoring(flip_held_out=False)
    assert [row[:2] for row in results] == [
        (doc_id, is_held_out(doc_id)) for doc_id in range(500)
    ]
    correct = [
        predicted == (doc_id % 5 == 0)
        for doc_id, held_out, _, predicted in results
        if held_out
    ]
    assert sum(correct) >= 0.98 * len(correct)
    assert run_scoring(flip_held_out=True) == results


def test_predicts_non_toxic_without_training_data(spark):
    result_df = classify_toxicity(
        documents(spark, EDGE_CASE_ROWS), labels(spark, [])
    ).select("doc_id", "predicted")
    assert Counter(collect_tuples(result_df)) == Counter(
        (doc_id, 0) for doc_id, _ in EDGE_CASE_ROWS
    )
    assert classify_toxicity(documents(spark, []), labels(spark, [(1, 1)])).isEmpty()
