"""Test column expressions against known values and plain Python reference implementations."""

import math
import random
from datetime import UTC, date, datetime
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from tests.builders import make_name_uuid
from wakeledger.functions import text
from wakeledger.functions.dates import utc_date
from wakeledger.functions.identifiers import name_uuid, reference_flow_name
from wakeledger.functions.numbers import (
    coalesce_zero,
    format_decimal,
    round_significant,
)
from wakeledger.functions.quality import downgrade_scores, format_scores, parse_scores
from wakeledger.functions.roots import greatest_root
from wakeledger.settings import Publishing


@pytest.fixture
def evaluate(spark):
    def evaluate_column(column, **inputs):
        return [
            row[0]
            for row in spark.createDataFrame(pa.table(inputs)).select(column).collect()
        ]

    return evaluate_column


def test_name_uuid_matches_existing_library_ids(evaluate):
    context = Publishing().flow_context
    services = {
        "container ship; residual fuel oil": "0d1b359b-72a1-3c00-aa2c-2102e8c81a17",
        "container ship; distillate": "e46da55e-5561-37d0-8e99-71fade967cf3",
        "chemical tanker; residual fuel oil": "8c3474d2-9fc0-3940-a631-ec4229207e82",
        "chemical tanker; distillate": "ce06ec4d-91ab-387e-8dd0-4358c1ea3633",
    }
    names = [f"Transport, {service} powered" for service in services]
    assert evaluate(name_uuid("x", lit(context)), x=names) == list(services.values())

    substances = {
        "Carbon dioxide": "b6f010fb-a764-3063-af2d-bcb8309a97b7",
        "Particulate matter, ≤ 2.5μm": "49a9c581-7c83-36b0-b1bd-455ea4c665a6",
    }
    air_flow_uuid = name_uuid("x", lit("emission/air"), lit("kg"))
    assert evaluate(air_flow_uuid, x=list(substances)) == list(substances.values())


def test_name_uuid_follows_unicode_case_rules(evaluate):
    names = ["", " padded ", "\ttab", "İZMİR", "ΒΟΛΟΣ", "Straße", "港", "🚢" * 500]
    assert evaluate(name_uuid("x"), x=names) == [make_name_uuid(name) for name in names]


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (reference_flow_name, {"a; b; c": "a; b", "a; b;\nc\n": "a; b", "a": "a"}),
        (
            text.zone_tag,
            {"SO2 ECA": "ECA", "SO2 nonECA": "nonECA", "DECANE": "", None: ""},
        ),
        (text.strip_zone_tag, {"SO2 nonECA": "SO2", "DECANE ": "DNE", "CO": "CO"}),
        (
            text.slug,
            {"Barge, Seagoing": "barge_seagoing", "Côtier (K3)🚢": "c_tier__k3__"},
        ),
        (
            text.title_case,
            {"ferry/RO-ro (k3b)": "Ferry/Ro-Ro (K3B)", "éLAN": "Élan", None: None},
        ),
        (text.plain_form, {"Ro-Ro, Côtier 3": "rorocôtier3"}),
        (text.below_top_category, {"a/b/c": "b/c", "a/": "", "a": None}),
        (
            parse_scores,
            {"(2;3)": [2, 3], "(12;3)": None, "(2;n.a.)": None, "(2)\n": None},
        ),
    ],
)
def test_text_functions(evaluate, function, cases):
    assert evaluate(function(col("x")), x=list(cases)) == list(cases.values())


def test_downgrade_scores_caps_at_five():
    assert format_scores(downgrade_scores((2, 5, 1), 1, 2)) == "(3;5;1)"


def test_rounding_to_significant_figures(evaluate):
    cases = {
        0.0: 0.0,
        -98765.4: -98770.0,
        9.9996: 10.0,
        7.24449e-12: 7.244e-12,
        1234.5: 1234.0,
        math.inf: math.inf,
        None: None,
    }
    assert evaluate(round_significant("x", 4), x=list(cases)) == list(cases.values())


def test_rounding_matches_python_formatting_across_magnitudes(evaluate):
    rng = random.Random(1)
    values = [rng.uniform(-10, 10) * 10.0 ** rng.randint(-17, 17) for _ in range(2000)]
    assert evaluate(round_significant("x", 4), x=values) == [
        float(f"{x:.3e}") for x in values
    ]


def test_format_decimal_avoids_scientific_notation(evaluate):
    values = [48000.0, 0.57 * 100, 0.0, 1e7, 41300000.5, -1.25e-5, 1 / 3e9, 2e15 + 0.5]
    expected = [format(Decimal(repr(value)), "f") for value in values]
    assert evaluate(format_decimal("x"), x=[*values, None]) == [*expected, None]


def test_utc_date_extracts_date_in_utc(evaluate):
    timestamps = [
        datetime(2024, 1, 31, 23, 59, 59, tzinfo=UTC),
        datetime(1969, 12, 31, 1, tzinfo=UTC),
    ]
    assert evaluate(utc_date("x"), x=timestamps) == [
        date(2024, 1, 31),
        date(1969, 12, 31),
    ]


def test_greatest_root_matches_numpy_roots(evaluate):
    quartics = np.random.default_rng(2).normal(size=(1000, 4))

    def reference_root(c4, c3, c1, c0):
        if c4 + c3 + c1 + c0 <= 0:
            return 1.0
        roots = np.roots([c4, c3, 0, c1, c0])
        return max(
            (r.real for r in roots if not r.imag and 0.5 <= r.real <= 1), default=0.0
        )

    names = ("c4", "c3", "c1", "c0")
    actual = evaluate(
        coalesce_zero(greatest_root(*names, 0.5)), **dict(zip(names, quartics.T))
    )
    assert actual == pytest.approx(
        [reference_root(*quartic) for quartic in quartics], rel=1e-8
    )


def test_greatest_root_distinguishes_near_double_root_from_no_root(evaluate):
    """``s^3 - 3 (3/4)^2 s + 2 (3/4)^3`` has a double root at 3/4."""
    constants = [2 * 0.75**3 - 2.25e-12, 2 * 0.75**3 + 1e-12]
    cubic = {
        "c4": [0.0] * 2,
        "c3": [1.0] * 2,
        "c1": [-3 * 0.75**2] * 2,
        "c0": constants,
    }
    actual = evaluate(greatest_root(*cubic, 0.5), **cubic)
    assert actual == [pytest.approx(0.750001, abs=1e-9), None]
