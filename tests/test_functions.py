"""Tests for column expressions against hand-computed values."""

import pytest
from pyspark.sql import functions as F

from evenmark.functions import aggregates, cells, labels, literal, quoted, rowwise
from evenmark.operators.abbreviations import with_abbreviations
from tests.helpers import make_df, collect_sorted


def evaluate_expression(spark, expression, values, data_type="string"):
    """Evaluate the expression over a column ``v`` containing the given values and return the results."""
    df = make_df(spark, [(value,) for value in values], f"v {data_type}")
    return [row[0] for row in df.select(expression).collect()]


def assert_evaluates_to(spark, expression, expected):
    assert (
        dict(zip(expected, evaluate_expression(spark, expression, expected)))
        == expected
    )


def test_text_trims_only_spaces_and_maps_missing_values_to_null(spark):
    expected = {
        " a b ": "a b",
        "\ta": "\ta",
        "": None,
        "  ": None,
        " NA ": None,
        "na": "na",
        None: None,
    }
    assert_evaluates_to(spark, cells.text("v"), expected)


def test_number_parses_only_plain_decimals(spark):
    valid_cases = {" 31.5 ": 31.5, "+8": 8.0, "-3": -3.0, "020.50": 20.5}
    invalid_inputs = [
        "NaN",
        "Infinity",
        "1e2",
        "31,5",
        "28/40",
        "３２",
        ".5",
        "5.",
        "5d",
        "20\n",
        "",
        None,
    ]
    assert_evaluates_to(
        spark, cells.number("v"), valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_parses_fit_score_from_first_digit(spark):
    assert_evaluates_to(
        spark,
        cells.first_digit("v"),
        {"Fit: 6": 6, "10 - Great Fit": 1, "6.5": 6, "７": None, "": None},
    )
    assert_evaluates_to(
        spark,
        cells.panel_digit("v"),
        {"MMI 1-2: 6": 6, "Leadership: 7 - Great Fit": 7, "MMI 1-2": None},
    )


def test_parses_fit_score_by_stripping_labels(spark):
    panel_cases = {
        "MMI 1-2: 1- Poor Fit": 1,
        "10 - Great Fit": 10,
        "6.5": 6.5,
        "Admin:3": None,
        "Preceptors: 5": None,
    }
    station_cases = {
        "Case - UTI: 8- Great Fit": 8,
        "Admin:3": 3,
        "Group Activity: 6": None,
        "admin: 3": None,
    }
    assert_evaluates_to(
        spark, cells.parse_fit_score("v", cells.PANEL_LABEL_PATTERN), panel_cases
    )
    assert_evaluates_to(
        spark, cells.parse_fit_score("v", cells.STATION_LABEL_PATTERN), station_cases
    )


def test_parses_votes_flags_interests_and_letter_grades(spark):
    assert_evaluates_to(
        spark, cells.vote("v"), {"1.00": True, "2": True, "0": False, "Y": None}
    )
    assert_evaluates_to(
        spark, cells.is_yes("v"), {" Y": True, "y": False, "Yes": False, "NA": None}
    )
    assert_evaluates_to(
        spark,
        cells.interest("v"),
        {"Not Specified": "", "not specified": "not specified", "": None},
    )
    assert_evaluates_to(
        spark,
        cells.letter_grade("v"),
        {" Highly Recommend": 1, "Do Not Recommend": 4, "fine": None},
    )


def apply_abbreviations(spark, texts, rules):
    rule_rows = [("own", step, *rule) for step, rule in enumerate(rules)][::-1] + [
        ("other", 0, ".", "x")
    ]
    rules_df = make_df(
        spark,
        rule_rows,
        "rule_set string, step_no int, find_regex string, replacement string",
    )
    texts_df = make_df(spark, zip(texts), "v string")
    return dict(
        collect_sorted(with_abbreviations(texts_df, rules_df, {"short": ("v", "own")}))
    )


def test_rules_apply_in_order_and_replace_literally(either):
    rules = [
        ("HEALTH SCIENCES? CENTER", "HSC"),
        (" - ELM AND HSC", ""),
        ("AND", "$1\\&"),
    ]
    expected = {
        "OAK - ELM AND HEALTH SCIENCES CENTER": "OAK",
        "A AND B AND C": "A $1\\& B $1\\& C",
        None: None,
    }
    assert apply_abbreviations(either, expected, rules) == expected
    assert apply_abbreviations(either, ["OAK"], []) == {"OAK": "OAK"}


def test_thousands_of_rules_apply_in_order(spark):
    increment_rules = [(f"^{n}$", str(n + 1)) for n in range(3000)]
    assert apply_abbreviations(spark, ["0", "2999", "x"], increment_rules) == {
        "0": "3000",
        "2999": "3000",
        "x": "x",
    }


def test_concat_columns_supports_three_null_handling_modes(spark):
    df = make_df(spark, [(None, "5", "7")], "a string, b string, c string")
    concatenated = [
        labels.concat_columns(["a", "b", "c"], ",", null_mode)
        for null_mode in ("skip", "null", "NA")
    ]
    assert tuple(
        df.select(*concatenated, labels.concat_columns(["b", "c"], ",", "null")).first()
    ) == ("5,7", None, "NA,5,7", "5,7")
    with pytest.raises(ValueError, match="unknown treatment"):
        labels.concat_columns(["a"], ",", "blank")


def test_escapes_special_characters_in_identifiers_and_literals(spark):
    name, text = "a.`b-c", "it's \\n"
    assert spark.range(1).toDF(name).selectExpr(
        quoted(name), literal(text)
    ).first() == (0, text)


def test_row_statistics_skip_nulls(spark):
    columns = ["a", "b", "c", "d"]
    df = make_df(
        spark,
        [(3.0, None, 1.0, 2.0), (None,) * 4],
        "a double, b double, c double, d double",
    )
    result_df = df.select(
        rowwise.row_sum(columns),
        rowwise.row_sum(columns, empty=None),
        rowwise.row_median(columns),
    )
    assert result_df.collect() == [(6, 6, 2), (0, None, None)]


def test_array_statistics_skip_nulls(spark):
    arrays = [[10.0, None, 1.0, 4.0, 2.0], [None], []]
    functions = [
        rowwise.array_median,
        rowwise.array_sum,
        rowwise.array_mean,
        rowwise.array_count_low,
    ]
    actual = evaluate_expression(
        spark,
        F.struct(*(function("v") for function in functions)),
        arrays,
        "array<double>",
    )
    assert actual == [(3, 17, 4.25, 2), (None, None, None, 0), (None, None, None, 0)]


def test_bullet_chart_values_returns_null_for_null_input(spark):
    assert evaluate_expression(
        spark, rowwise.bullet_chart_values(F.lit(9.0), "v", 14), [5.0, None], "double"
    ) == [[9, 5, 14], None]


def test_quartiles_interpolate_unless_approximate(spark):
    values = [1.0, 2.0, None, 4.0, 10.0]
    assert evaluate_expression(
        spark, F.struct(*aggregates.quartiles("v")), values, "double"
    ) == [(1.75, 3, 5.5)]
    assert evaluate_expression(
        spark, F.struct(*aggregates.quartiles("v", accuracy=100)), values, "double"
    ) == [(1, 2, 4)]


def test_strict_aggregates_propagate_nulls(spark):
    aggregate_struct = F.struct(
        aggregates.count_low_fits("v"),
        aggregates.null_if_any_missing(F.median("v"), "v"),
    )
    assert evaluate_expression(spark, aggregate_struct, [2.0, 1.0], "double") == [
        (2, 1.5)
    ]
    assert evaluate_expression(spark, aggregate_struct, [8.0, None], "double") == [
        (0, None)
    ]


def test_collect_ordered_skips_nulls(spark):
    df = make_df(spark, [(2, "a"), (0, "c"), (1, None)], "slot int, v string")
    assert df.agg(aggregates.collect_ordered(F.col("v"), ["slot"])).first()[0] == [
        "c",
        "a",
    ]


def test_correlation_requires_three_rows_and_nonzero_variance(spark):
    rows = [
        (1, 1, 6),
        (1, 2, 4),
        (1, 3, 2),
        (2, 1, 5),
        (2, 2, 5),
        (2, 3, 5),
        (3, 1, 1),
        (3, 2, 2),
    ]
    result_df = (
        make_df(spark, rows, "g int, x int, y int")
        .groupBy("g")
        .agg(aggregates.correlation("x", "y"))
    )
    assert dict(result_df.collect()) == {1: pytest.approx(-1), 2: None, 3: None}
