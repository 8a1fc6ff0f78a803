"""The corpus pipeline over a small corpus with a known result, and operators on tables without rows.

All texts and addresses here are made up for the tests."""

import hashlib
import os
import random

import corpus_pipeline

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(chance, sentences):
    def word():
        return "".join(chance.choice(["ta", "ri", "no", "el", "su", "ka", "mo"]) for _ in range(chance.randint(1, 4)))
    return " ".join(" ".join(word() for _ in range(11)).capitalize() + "." for _ in range(sentences))


def test_each_stage_takes_out_what_it_should(spark, tmp_path):
    chance = random.Random(6)
    texts = {i: prose(chance, 12) for i in range(10)}
    item = prose(chance, 3)
    texts[3] = texts[3] + " Write to joe.doe@mail.example.org before noon."
    others = {20: texts[1], 21: texts[2] + " Tarino.",  # a copy, and nearly one
              22: f"{prose(chance, 6)} {item} {prose(chance, 6)}",  # holds a benchmark item
              23: "too short", 24: None, 25: "# | # " * 50}
    rows = [(i, t, "xx", None if i % 2 else "web", len(t or "")) for i, t in (texts | others).items()]
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    texts[3] = texts[3].replace("joe.doe@mail.example.org", "[EMAIL]")
    found = {r["doc_id"]: r["decoded_sha256"] for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert found == {i: hashlib.sha256(t.encode()).hexdigest() for i, t in texts.items()}
