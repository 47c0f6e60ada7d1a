import re

from shelfwise.llm.decontamination import contained_items, without_items
from shelfwise.llm.jobs import contaminated_documents

ITEM = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen"


def shingles(text, width=5):
    words = re.findall(r"[^\W_]+", text.lower())
    n = min(width, len(words))
    return {tuple(words[k:k + n]) for k in range(len(words) - n + 1)} if words else set()


def by_hand(docs, items, share=0.8):
    """Every document against every item."""
    out, held = set(), {d: {n: shingles(t, n) for n in range(1, 6)} for d, t in docs.items()}
    for i, text in items.items():
        own = shingles(text)
        width = len(next(iter(own), ()))
        for d in docs:
            if own and len(own & held[d][width]) >= share * len(own):
                out.add((d, i))
    return out


def test_finds_what_comparing_all_pairs_finds(spark, data_dir, texts):
    items = {r["item_id"]: r["text"] for r in spark.read.parquet(f"{data_dir}/benchmark.parquet").collect()}
    found = {(r["doc_id"], r["item_id"]) for r in contaminated_documents(spark, data_dir).collect()}
    assert found == by_hand(texts, items)


def test_items_hidden_in_long_and_odd_texts(spark, documents):
    filler = " ".join(f"w{k}" for k in range(20_000))
    altered = ITEM.replace("seven", "SEVEN!").replace("ten", "ten,\n")
    docs = {0: f"{filler} {altered} {filler}", 1: filler, 2: "", 3: ITEM.replace("seven", "x").replace("three", "y"), 4: "a short question here",
            5: ITEM.replace("fourteen", "z"), 6: ITEM}
    items = {0: ITEM, 1: "short question", 2: "", 3: "!!", 4: ITEM}
    table = documents(*docs.items(), (7, None), (None, ITEM), (6, ITEM))
    bench = spark.createDataFrame([*items.items(), (None, ITEM), (5, None), (0, ITEM)], "item_id long, text string")
    rows = contained_items(table, bench).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in rows) == sorted(by_hand(docs, items))
    assert {(0, 0), (4, 1), (5, 0)} <= {(r["doc_id"], r["item_id"]) for r in rows}
    left = without_items(table.withColumnRenamed("lang", "item_id"), bench)
    assert sorted((r["doc_id"] is None, r["doc_id"]) for r in left.select("doc_id").collect()) == [(False, 1), (False, 2), (False, 3), (False, 7), (True, None)]
    assert left.columns == ["doc_id", "text", "item_id"]


def test_empty_tables(spark, documents):
    bench = spark.createDataFrame([(1, ITEM)], "item_id long, text string")
    assert contained_items(documents(ITEM).limit(0), bench).count() == 0
    assert contained_items(documents(ITEM), bench.limit(0)).count() == 0


def test_repeated_rows_count_once(documents):
    """Seven of ten shingles are too few, even if the row comes twice or another row of the id has the others."""
    most = ITEM.replace("two", "x")
    rest = "x y z " + ITEM.split("nine", 1)[1]
    bench = documents((1, ITEM)).toDF("item_id", "text", "lang")
    short = ITEM.replace("twelve", "x")
    assert contained_items(documents((1, short), (1, short), (2, short), (2, rest)), bench).count() == 0
    (row,) = contained_items(documents((1, most), (1, most), (1, rest)), bench).collect()
    assert (row["n_found"], row["containment"]) == (8, 0.8)
