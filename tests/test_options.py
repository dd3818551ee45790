from __future__ import annotations

import pytest

from halfspace.jobs.queue import check_requests
from halfspace.options import OptionError, TrainOptions
from halfspace.sources.tables import create_local_table


@pytest.mark.parametrize(
    ("text", "verdict"),
    [
        *(
            (text, "bad option")
            for text in (
                "s 2",
                "-S 2",
                "\N{EN DASH}s 2",
                "-s 2.5",
                "-s 2147483648",
                "-s \N{ARABIC-INDIC DIGIT TWO}",
                "-s\N{NO-BREAK SPACE}2",
                "-c",
                "-c 0,5",
                "-c 1e999",
                "-c 1_0",
                "-e nan",
                "-w 2",
                "-w1.5 2",
                "-q 1",
                "-v 1 -v 5",
                "-c 0 -x 1",
            )
        ),
        ("-e 0 -c 0", "eps <= 0"),
        ("-s 9 -c 0 -p -1", "C <= 0"),
        ("-s 9 -p -1", "p < 0"),
        ("-s 8", "unknown solver type"),
    ],
)
def test_parse_reports_first_error(text, verdict):
    with pytest.raises(OptionError) as exc_info:
        TrainOptions.parse(text)
    assert exc_info.value.verdict == verdict


@pytest.mark.parametrize(
    ("solver", "eps"), [(0, 0.01), (1, 0.1), (5, 0.01), (11, 0.001), (13, 0.1)]
)
def test_default_eps_depends_on_solver(solver, eps):
    assert TrainOptions.parse(f"-s {solver}").eps == eps


def test_repeated_options_override_but_class_weights_multiply():
    options = TrainOptions.parse(" -c -1\t-c +2. -w-1 3 -w1 .5 -q -w-1 2\r")
    assert [options.class_cost(label) for label in (-1, 1, 7)] == [12, 1, 2]


def test_check_requests_validates_each_row(spark):
    rows = [(1, None), (2, "-s 11 -v 3 -w2 4 -w2 0 -B 1"), (3, "-c 0")]
    validated_df = check_requests(
        create_local_table(spark, rows, "run_id BIGINT, option_text STRING")
    )
    assert sorted(validated_df.collect()) == [
        (1, "ok", 0, 1.0, 0.1, -1.0, 0.01, None, [], []),
        (2, "ok", 11, 1.0, 0.1, 1.0, 0.001, 3, [2, 2], [4.0, 0.0]),
        (3, "C <= 0", *[None] * 8),
    ]
