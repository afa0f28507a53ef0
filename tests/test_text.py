import random

import pytest

from cobble.functions.rewrite import rewrite_lines, rule_dictionary, rule_hits
from cobble.plans import text as T
from tests.oracle import assert_matches


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_dictionary_matches_sql(spark, request, folder):
    base = request.getfixturevalue(folder)
    assert_matches(T.rule_dictionary(spark, base), T.RULE_DICTIONARY_SQL, base)


def _python_fold(rules, text):
    for old, new in rules:
        text = text.replace(old, new or "")
    return text


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_rewrite_equals_python_fold(spark, request, folder):
    base = request.getfixturevalue(folder)
    rules = [(r["old"], r["new"]) for r in T.rule_dictionary(spark, base).orderBy("pos").collect()]
    src = spark.read.parquet(f"{base}/text_lines.parquet").collect()
    expected = {(r["doc_name"], r["line_no"]): _python_fold(rules, r["value"]) for r in src}
    got = {(r["doc_name"], r["line_no"]): r["value"] for r in T.rewrite_text_lines(spark, base).collect()}
    assert got == expected
    docs = {}
    for (d, n), v in sorted(expected.items()):
        docs.setdefault(d, []).append(v)
    joined = {r["doc_name"]: (r["text"], r["n_chars"]) for r in T.concat_doc_lines(spark, base).collect()}
    assert joined == {d: ("".join(v), len("".join(v))) for d, v in docs.items()}
    total = T.rewritten_char_total(spark, base).first()
    assert total["n_lines"] == len(expected)
    assert total["n_chars"] == sum(len(v) for v in expected.values())


def test_rules_chain_and_literal_dot(spark):
    rules = spark.createDataFrame([(1, "x", "y"), (2, "y", "z"), (3, ".", "!"), (4, "", "#"), (5, None, "?"),
                                   (6, "a", "A"), (7, "a", None)], "pos int, old string, new string")
    dictionary, dropped = rule_dictionary(rules)
    assert sorted(r["pos"] for r in dropped.collect()) == [4, 5, 6]
    lines = spark.createDataFrame([("d", 1, "xy"), ("d", 2, "a.b"), ("d", 3, None)],
                                  "doc_name string, line_no bigint, value string")
    got = {r["line_no"]: r["value"] for r in rewrite_lines(lines, dictionary).collect()}
    assert got == {1: "zz", 2: "!b", 3: None}


def test_concat_ignores_partitioning(spark, sf001):
    a = {r["doc_name"]: r["text"] for r in T.concat_doc_lines(spark, sf001).collect()}
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = {r["doc_name"]: r["text"] for r in T.concat_doc_lines(spark, sf001).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert a == b


def test_write_reports_totals_of_the_same_run(spark, sf001, workdir):
    totals = T.write_rewritten_lines(spark, sf001, f"{workdir}/rewritten")
    expected = T.rewritten_char_total(spark, sf001).first()
    assert totals == {"n_lines": expected["n_lines"], "n_chars": expected["n_chars"]}
    assert spark.read.parquet(f"{workdir}/rewritten").count() == expected["n_lines"]


def test_rewrite_plan_has_no_python_and_no_shuffle(spark, sf001):
    plan = T.rewrite_text_lines(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "Exchange" not in plan


def test_large_dictionary_path_gives_the_same_text(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/text_lines.parquet")
    dictionary, _ = rule_dictionary(spark.read.parquet(f"{sf001}/replace_rules.parquet"))
    inline = {(r["doc_name"], r["line_no"]): r["value"] for r in rewrite_lines(lines, dictionary).collect()}
    folded = {(r["doc_name"], r["line_no"]): r["value"]
              for r in rewrite_lines(lines, dictionary, max_inline_rules=0).collect()}
    assert inline == folded


def test_document_assembly_follows_line_numbers(spark):
    lines = spark.createDataFrame([("d", 3, "é"), ("d", 1, "ab"), ("d", 2, ""), ("d", 4, None)],
                                  "doc_name string, line_no bigint, value string").repartition(3)
    row = T.assemble_documents(lines).first()
    assert row["text"] == "abé" and row["n_chars"] == 3


def test_ten_thousand_rules_equal_the_plain_rewrite(spark):
    rng = random.Random(2)
    word = lambda low, high: "".join(rng.choice("abcdé 🙂") for _ in range(rng.randint(low, high)))
    # Short rules that make each other's search strings, and a chain in which every rule turns the text of the one before into the next.
    rows = [(i, word(1, 7), word(0, 4) or None) for i in range(7000)] + [(7000 + i, f"<{i}>", f"<{i + 1}>") for i in range(3001)]
    dictionary, _ = rule_dictionary(spark.createDataFrame(rows, "pos int, old string, new string"))
    texts = [None, "", "a<0>b<0>", *[word(0, 60) for _ in range(200)]]
    lines = spark.createDataFrame(list(enumerate(texts)), "line_no int, value string")
    rules = [(r.pos, r.old, r.new or "") for r in dictionary.orderBy("pos").collect()]
    usage = {}
    for i, text in enumerate(texts):
        for pos, old, new in rules if text else []:
            if old in text:
                hits, held = usage.get(pos, (0, 0))
                usage[pos] = hits + text.count(old), held + 1
                text = text.replace(old, new)
        texts[i] = text
    for size in (100_000, 999):
        assert dict(map(tuple, rewrite_lines(lines, dictionary, rules_per_block=size).collect())) == dict(enumerate(texts))
        assert {r.pos: (r.n_hits, r.n_lines) for r in rule_hits(lines, dictionary, rules_per_block=size).collect()} == usage


def test_rule_usage_equals_a_python_count(spark, sf001):
    rules = [(r.pos, r.old, r.new or "") for r in T.rule_dictionary(spark, sf001).orderBy("pos").collect()]
    expected = {pos: [0, 0] for pos, *_ in rules}
    for r in spark.read.parquet(f"{sf001}/text_lines.parquet").collect():
        text = r.value
        for pos, old, new in rules:
            expected[pos][0] += text.count(old)
            expected[pos][1] += old in text
            text = text.replace(old, new)
    got = {r.pos: [r.n_hits, r.n_lines] for r in T.rule_usage(spark, sf001).collect()}
    assert got == expected and any(n for n, _ in got.values())


@pytest.mark.parametrize("size", [7, 10_000])
def test_pieces_join_to_the_documents(spark, size):
    rng = random.Random(size)
    rows = [("long", i, rng.choice(["", "é🙂", "x" * 5, "ab" * 40])) for i in range(2000)]
    rows += [("empty", 1, ""), ("empty", 2, None), ("exact", 3, "y" * size), ("short", -4, "b"), ("short", -9, "a")]
    whole = {}
    for name, _, value in sorted(rows, key=lambda r: r[:2]):
        whole[name] = whole.get(name, "") + (value or "")
    rng.shuffle(rows)
    lines = spark.createDataFrame(rows, "doc_name string, line_no bigint, value string").repartition(6)
    found = sorted(map(tuple, T.document_pieces(lines, size).collect()))
    assert found == sorted((name, i // size + 1, i + 1, text[i:i + size]) for name, text in whole.items() for i in range(0, max(1, len(text)), size))


def test_exported_pieces_hold_all_characters(spark, odd):
    total = T.export_document_pieces(spark, odd).selectExpr("sum(length(text))").first()[0]
    assert total == T.rewritten_char_total(spark, odd).first()["n_chars"]
