"""All stages of the corpus pipeline over made-up documents, each with one reason to go or to stay."""

import random
from array import array

import corpus_pipeline
from postlens.llm.tokenizers import load, tokenizer_json


def _texts(rng):
    words = [f"w{c}{d}" for c in "abcdefghij" for d in "klmnopqrst"]

    def prose(n):
        return " ".join(rng.choices(words, k=n))

    shared, near = prose(12), prose(80)
    texts = {i: prose(40) for i in range(20)}
    texts |= {i: f"{prose(20)} you zorkface {prose(10)}" for i in range(20, 40)}  # an invented insult
    texts |= {50: near, 51: near, 52: near.replace(" ", "  ", 3) + " more", 53: None, 54: "", 55: " \n"}
    texts |= {60: f"{prose(15)} {shared} {prose(15)}", 61: f"{prose(15)} {shared[:25]} {prose(15)}"}
    texts |= {70: f"{prose(9)} write to a.b@example.com {prose(9)}"}
    return texts, shared


def test_stages_keep_clean_documents_and_drop_the_others(spark, tmp_path, tokenizers):
    texts, shared = _texts(random.Random(3))
    rows = [(i, t, "en", "x") for i, t in texts.items()]
    tables = {"documents": (rows, "doc_id long, text string, found_id string, toxicity_score string"),
              "labels": ([(i, 1, int(i >= 20)) for i in range(40)], "doc_id long, quality int, toxic int"),
              "benchmark": ([("b1", shared), ("b2", None)], "item_id string, text string")}
    for name, (data, schema) in tables.items():
        spark.createDataFrame(data, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    kept = [*range(20), 50, 53, 61, 70]
    seen = {name: None for name, _ in corpus_pipeline.STAGES}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        seen[name] = {r["doc_id"]: r["text"] for r in docs.collect()}
        assert docs.columns == ["doc_id", "text", "found_id", "toxicity_score"]
    assert set(seen["toxicity"]) == set(texts) - set(range(20, 40))
    assert set(seen["near_duplicates"]) == {*kept, 60} and set(seen["decontamination"]) == set(kept)
    masked = {i: texts[i] and texts[i].replace("a.b@example.com", "[EMAIL]") for i in kept}
    assert seen["personal_data"] == masked
    tokenizer = load(tokenizer_json(corpus_pipeline.TOKENIZER))
    got = {r["doc_id"]: r["ids"] for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert got == {i: array("I", tokenizer.encode(t or "", add_special_tokens=False).ids).tobytes() for i, t in masked.items()}
