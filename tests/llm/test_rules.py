import random
import re
from collections import Counter

from pyspark.sql.functions import raise_error, repeat, sha2

from tests.compare import assert_same_rows, get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    assert_extra_columns_preserved,
    documents,
    random_text,
    split_on_whitespace,
    write_documents,
)
from tickloom.llm import queries
from tickloom.llm.rules import RULES, Rule, apply_rules, estimate_rules


def expected_metrics(text):
    words = split_on_whitespace(text)
    lines = [line for line in text.split("\n") if split_on_whitespace(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_words = len(
        {
            n + k
            for n, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for k in range(3)
        }
    )
    return (
        len(words),
        len("".join(words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        repeated_words,
        len(words) < 50 or 2 * repeated_words > len(words),
    )


def test_metrics_match_reference_implementation(spark, tmp_path):
    rng = random.Random(1)
    fragments = [
        "a",
        "a\x01",
        "1",
        "10",
        "#",
        "\U0001f315",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        " ",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(400))) for _ in range(150)]
    texts += [f"a{chr(code)}b" for code in (*range(34), 0x85, 0xA0, 0x2028, 0x3000)]
    rows = [*EDGE_CASE_DOCS, (9, "a a a a"), *enumerate(texts, 10)]
    result_df = queries.quality_rules(spark, write_documents(tmp_path, rows))
    actual = result_df.collect()
    assert_same_rows(
        [row[:-1] for row in actual], [(n, *expected_metrics(t or "")) for n, t in rows]
    )
    assert not any(row.kept and row.base_failed for row in actual)
    assert not re.search("Python|Arrow", get_physical_plan(result_df))


def test_each_rule_rejects_its_target_quality_issue(spark):
    rng = random.Random(2)
    clean = random_text(rng, 80)
    texts = {
        None: clean,
        "too_short": None,
        "repeated_phrases": f"{clean} {clean}",
        "symbols": clean.replace(" ", "# "),
        "repeated_lines": clean + "\nmenu" * 5,
        "word_length": " ".join(word * 4 for word in clean.split()),
        "few_letters": " ".join(str(1000 + n) for n in range(80)),
        "shouting": clean.upper(),
    }
    docs_df = documents(spark, list(enumerate(texts.values())), "kept", "rejected_by")
    rows = sorted(apply_rules(docs_df).collect())
    assert [(row.rejected_by, row.kept) for row in rows] == [
        (name, not name) for name in texts
    ]
    assert texts.keys() - {None} == {rule.name for rule in RULES}
    assert_extra_columns_preserved(rows)


def test_rules_are_ordered_by_rejection_rate_per_cost(spark):
    def expensive_predicate(m):
        return sha2(repeat(m["text"], 200_000), 512) != ""

    rules = [
        Rule("useless", lambda m: m["n_words"] > 5),
        Rule("costly", lambda m: expensive_predicate(m) & (m["text"] > "2")),
        Rule("cheap", lambda m: m["text"] > "5"),
    ]
    estimates = estimate_rules(
        spark.range(10, 100).selectExpr("string(id) AS text"), rules
    )
    assert [
        (estimate.rule.name, round(90 * estimate.rejection)) for estimate in estimates
    ] == [
        ("cheap", 50),
        ("costly", 80),
        ("useless", 0),
    ]


def test_rule_evaluation_short_circuits_after_rejection(spark):
    rules = [
        RULES[0],
        Rule("never reached", lambda m: raise_error(m["text"]).cast("boolean")),
    ]
    result_df = apply_rules(documents(spark, [(1, "short")]), rules, sample_rows=0)
    assert result_df.first().rejected_by == "too_short"


def test_empty_input_returns_no_rows(spark):
    assert apply_rules(documents(spark, []), report=["n_words"]).collect() == []
