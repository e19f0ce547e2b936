"""Test text statistics against a brute-force reference, and boilerplate removal on synthetic hosts."""

import random
import re
from collections import Counter

import pytest

from postledger.llm.quality_rules import (
    QualityThresholds,
    clean_documents,
    evaluate_documents,
    text_statistics,
)
from postledger.statements import load_statement
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    count_rows_by,
    documents,
    make_edge_case_documents,
    make_edge_case_rows,
    prose,
    extract_words,
)
from tests.support.results import (
    assert_same_rows,
    get_executed_plan,
    collect_as_dict,
    sql,
)


def reference_statistics(text):
    words = extract_words(text)
    lines = [line for line in (text or "").split("\n") if extract_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    symbols = re.findall(r"[#*$%&|<>]", text or "")
    n_repeated_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        len(symbols),
        n_repeated_lines,
        len(repeated_positions),
    )


def test_statistics_match_brute_force(spark):
    rng = random.Random(0)
    fragments = [
        "a",
        "a",
        "b",
        "A",
        "ab",
        "#",
        "🙂|",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\x0b",
        "\u00a0",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(120))) for _ in range(400)]
    texts += [
        "a a a",
        "a a a a",
        50_000 * "x y ",
        *(text for _, text, _ in make_edge_case_rows()),
    ]
    docs_df = documents(
        spark, [(doc_id, text, "a") for doc_id, text in enumerate(texts)]
    )
    for doc_id, stats in docs_df.select("doc_id", text_statistics("text")).collect():
        assert tuple(stats) == reference_statistics(texts[doc_id])


def test_base_rules_at_threshold_boundaries(spark):
    def make_text(n_distinct, n_repeated):
        return " ".join(
            [f"w{'x' * n}" for n in range(n_distinct)] + n_repeated * ["again"]
        )

    texts = [make_text(49, 0), make_text(50, 0), make_text(30, 30), make_text(30, 31)]
    evaluated_df = evaluate_documents(
        documents(spark, [(doc_id, text, "a") for doc_id, text in enumerate(texts)])
    )
    assert collect_as_dict(evaluated_df, "doc_id", "base_failed") == {
        0: True,
        1: False,
        2: False,
        3: True,
    }
    assert collect_as_dict(evaluated_df, "doc_id", "kept") == {
        0: False,
        1: True,
        2: True,
        3: False,
    }


def test_removes_frequent_lines_and_drops_mostly_boilerplate_documents(
    spark, as_if_large
):
    notice = prose(99, 60)
    rows = [
        (n, f"Page {n} of  10\n{prose(n)}\n\npage {n + 50} OF 10 ", None)
        for n in range(5)
    ]
    rows += [(n, f"Page {n} of 10\n{prose(n)}", "four pages") for n in range(10, 14)]
    rows += [
        (n, f"{notice}\n{prose(n, 20 if n == 20 else 90)}", "notices")
        for n in range(20, 25)
    ]
    rows += [(n, prose(30), "copies") for n in range(30, 40)]
    evaluated_df = evaluate_documents(documents(spark, rows))
    clean_texts = collect_as_dict(evaluated_df, "doc_id", "clean_text")
    assert clean_texts[0] == prose(0) + "\n"
    assert clean_texts[10] == f"Page 10 of 10\n{prose(10)}"
    assert clean_texts[21] == prose(21, 90)
    assert clean_texts[30] == prose(30)
    assert count_rows_by(evaluated_df.where("NOT kept"), "doc_id", "base_failed") == {
        (20, False): 1
    }
    assert count_rows_by(evaluated_df, "n_removed_lines") == {
        (2,): 5,
        (1,): 5,
        (0,): 14,
    }


def test_removes_lines_only_above_max_line_share(spark):
    rows = [(n, f"{'rare' if n < 5 else 'usual'}\n{prose(n)}", "a") for n in range(20)]
    cleaned_df = clean_documents(
        documents(spark, rows), limits=QualityThresholds(max_line_share=0.25)
    )
    assert collect_as_dict(cleaned_df, "doc_id", "text") == {
        n: f"rare\n{prose(n)}" if n < 5 else prose(n) for n in range(20)
    }


def test_removes_same_lines_on_small_and_large_hosts(spark):
    def make_text(n):
        return prose(n) + (n < 4) * "\nThank you"

    host_sizes = {"small": 20, "hot": 1500}
    rows = [
        (n, make_text(n) + (n < 5) * "\nAll rights reserved.", host)
        for host, size in host_sizes.items()
        for n in range(size)
    ]
    cleaned_df = clean_documents(documents(spark, rows))
    assert count_rows_by(cleaned_df) == Counter(
        (n, make_text(n), host) for n, _, host in rows
    )


@pytest.mark.parametrize("others", [5, 1500])
def test_preserves_near_duplicates_and_drops_templated_pages(
    spark, as_if_large, empty_dir, others
):
    def make_near_duplicate(n):
        lines = [prose(9000, 200), prose(9001, 40), prose(9002, 40)]
        lines[n % 3] += f" edit{'x' * n}"
        return "\n".join(lines)

    clean_texts = {n: make_near_duplicate(n) for n in range(12)} | {
        n: prose(n) for n in range(100, 100 + others)
    }
    rows = [
        (n, text + (n < 105) * "\nAll rights reserved.", None)
        for n, text in clean_texts.items()
    ]
    rows += [(n, f"{prose(9003, 60)}\n{prose(n, 30)}", None) for n in range(20, 26)]
    docs_df = documents(spark, rows)
    evaluated_df = evaluate_documents(docs_df)
    assert (
        collect_as_dict(evaluated_df.where("kept"), "doc_id", "clean_text")
        == clean_texts
    )
    sql_result = sql(
        empty_dir, load_statement("line_frequency_rules"), documents=docs_df
    )
    assert_same_rows(evaluated_df.drop("clean_text"), sql_result)


def test_evaluates_edge_case_documents_without_python_udfs(spark):
    evaluated_df = evaluate_documents(make_edge_case_documents(spark))
    assert not re.search("Python|Pandas|Arrow", get_executed_plan(evaluated_df))
    assert count_rows_by(evaluated_df, "doc_id") == Counter(
        (doc_id,) for doc_id, _, _ in make_edge_case_rows()
    )
    cleaned_df = clean_documents(make_edge_case_documents(spark))
    assert_extra_columns_preserved(cleaned_df)
    assert count_rows_by(cleaned_df, "doc_id", "text", "source") == Counter(
        row for row in make_edge_case_rows() if len(extract_words(row[1])) >= 50
    )


def test_empty_input_returns_no_rows(spark):
    assert evaluate_documents(documents(spark, [])).collect() == []
