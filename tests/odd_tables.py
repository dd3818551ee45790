"""Small input tables of edge-case rows. All data, including the corrupted text, is synthetic."""

from __future__ import annotations

import math
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

_ARROW_TYPES = {
    "text": pa.string(),
    "int": pa.int32(),
    "long": pa.int64(),
    "double": pa.float64(),
    "time": pa.timestamp("us"),
    "ints": pa.list_(pa.int32()),
    "floats": pa.list_(pa.float32()),
    "sparse": pa.list_(pa.struct([("idx", pa.int32()), ("val", pa.float64())])),
}
TABLE_SCHEMAS = {
    "example_lines": "file_name:text line_no:long line_text:text written_at:time",
    "examples": "row_id:long origin:text binary_label:int class_label:int response:double "
    "features:sparse",
    "feature_cells": "feature_id:long row_id:long val:double",
    "score_requests": "request_id:long model_id:long sent_at:time true_label:double "
    "features:sparse",
    "models": "model_id:long model_name:text task:text solver:int nr_class:int class_labels:ints "
    "nr_feature:int bias:double cost_c:double tube_p:double",
    "model_weights": "model_id:long class_pos:int idx:int w:double",
    "model_lines": "file_name:text line_no:long line_text:text",
    "train_requests": "run_id:long option_text:text",
    "matrix_entries": "system_id:long i:long j:long v:double",
    "matrix_lines": "system_id:long line_no:long line_text:text",
    "system_vectors": "system_id:long i:long b:double x:double",
    "grid_lines": "case_id:long file_kind:text line_no:long line_text:text",
    "embeddings": "vec_id:long embedding:floats label:int",
    "lineitem": "l_orderkey:long l_linenumber:int l_quantity:double l_extendedprice:double "
    "l_discount:double l_tax:double l_returnflag:text",
}

_BASE_TIMESTAMP = datetime(2024, 2, 28, 23, 59, 59)

EDGE_CASE_LINES = [
    "\N{BYTE ORDER MARK}1 1:1",
    "+1",
    "\t-1.5  +2:.5\t003:2.  7:15e-1 \r",
    "0.9 1:0 1600:1E-3",
    "-0.5 1:1\r2:1",
    None,
    "",
    " \r",
    "# comment",
    "nan 1:1",
    "1e999 1:1",
    "1 a:1",
    "1 5",
    "1 :5",
    "1 1.0:5",
    "1 2147483648:1",
    "1 3:1 2:1",
    "1 2:1 2:0 1:4",
    "1 2:x 2:1",
    "1 0:1 2:1",
    "1 -1:1",
    "1 2:",
    "1 2:1:1",
    "1 2:1d",
    "1 2:1e400",
    "1 2:0,5",
    "1 2:1\N{NO-BREAK SPACE}3:1",
    "1 \N{ARABIC-INDIC DIGIT ONE}:1",
    "\N{MINUS SIGN}1 1:1",
    "1 1:1\N{LINE SEPARATOR}",
]

_MODEL_HEADER = "solver_type L2R_LR|nr_class 2|label 1 -1|nr_feature 2|bias -1"
MODEL_FILES = {
    "current.model": "bias 2|label 0 1 -1||nr_feature 3\r|nr_class\t3|solver_type L2R_LR_DUAL| w |"
    "0 1.5 -1||.5 -2. 3e0|0 0 0|0.25 0.25 -1",
    "m1": "solver_type L2R_L2LOSS_SVR|nr_class 2|nr_feature 1|bias 0|w|0|0",
    "_joint 100%+é": "solver_type MCSVM_CS|nr_class 2|label 4 2|nr_feature 1|bias -1|w|1 -1",
    "one class": "solver_type L1R_LR|nr_class 1|label 9|nr_feature 1|bias -1|w|2",
    "m2": f"{_MODEL_HEADER}|w|1",
    "long": f"{_MODEL_HEADER}|w|1|2|3",
    "wide": f"{_MODEL_HEADER}|w|1|2 3",
    "infinite": f"{_MODEL_HEADER}|w|1|1e999",
    "second marker": f"{_MODEL_HEADER}|w|1|w",
    "late solver": f"{_MODEL_HEADER}|w|1|solver_type X",
    "no marker": "solver_type X|1|2",
    "blank": " |",
    "lower case": "solver_type l2r_lr|w",
    "no solver name": "solver_type|nr_class 2|label 1 -1|nr_feature 1|bias -1|w|1",
    "twice": f"{_MODEL_HEADER}|bias -1|w|1|2",
    "stray": f"{_MODEL_HEADER}|3|w|1|2",
    "equal labels": "solver_type L2R_LR|nr_class 2|label 1 +1|nr_feature 1|bias -1|w|1",
    "labelled tube": "solver_type L2R_L2LOSS_SVR|nr_class 2|label 1 2|nr_feature 1|bias -1|w|1",
    "late bias": "solver_type L2R_LR|nr_class 2|label 1 2|nr_feature 1|rho 1|w|bias 1",
    "huge": "solver_type L2R_LR|nr_class 2|label 1 2|nr_feature 2147483647|bias 1|w|1",
}

MATRIX_FILES = {
    101: "4 1 0||1\t3  -1 \r|0 -1 2",
    102: "2",
    103: "1 2|3 4",
    104: "1 1|1 1",
    105: "0 1|1 2",
    106: "1 2|2",
    107: "1 0 0|0 1 0",
    108: "1 nan|0 1",
    109: " |",
    -110: "1 2|2 1",
    111: "1e999",
}

_BUS_TEMPLATE = "0 0 1 1.0 0.0 {} 20.0 4"
GRID_FILES = {
    (1, "sys"): " 0,  100.5|0|0 TITLE"
    f"|30 3 1.5 2 {_BUS_TEMPLATE.format(repr(' NORTH 0 É '))} / remark"
    f"|10 1 ***** 2 {_BUS_TEMPLATE.format('UNQUOTED')}|"
    f"|30 2 1 2 {_BUS_TEMPLATE.format(repr(''))}|-4 3|00 1|0 / END"
    "|30 1 5 6 0 0 1 0 1 0 0 0 0 1 1 100 9 1|99 x|\t0"
    "|10 30 1 .1 .2 .3 1 1 1 0.9 3 0 0 0 0 1|10 77|***** -4|0|5 5 after the last section|0",
    (1, "ses"): "0|0|0|0|0|10 1 2 1 7 1.02 0.01 / meter 2|0|0 FLOWS"
    "|10 30 1 -1 2 1 7 55 0.5|0|0|0|30 1 2 1 7 9 9|30 1 2||0||77|0|END|1 1",
    (2, "sys"): "0 base|||7 3|***** 3|0|7 1 1",
    (-3, "ses"): "||||| 10 1 2 1 7 1.02 0.01",
}


def write_tables(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    for name, rows in tables.items():
        fields = [column.split(":") for column in TABLE_SCHEMAS[name].split()]
        schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in fields])
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def write_edge_case_tables(output_dir: Path) -> str:
    rng = np.random.default_rng(7)
    examples = _make_examples(rng)
    models, weights = _make_models(rng)
    entries, vectors = _make_linear_systems(rng)
    grid_lines = [
        (*key, *line)
        for key, text in GRID_FILES.items()
        for line in _enumerate_lines(text)
    ]
    tables = {
        "examples": examples,
        "example_lines": _make_example_lines(examples),
        "feature_cells": _make_feature_cells(examples),
        "models": models,
        "model_weights": weights,
        "score_requests": _requests(examples, len(models)),
        "model_lines": [
            (n, *line)
            for n, text in MODEL_FILES.items()
            for line in _enumerate_lines(text)
        ],
        "matrix_lines": [
            (n, *row)
            for n, text in MATRIX_FILES.items()
            for row in _enumerate_lines(text)
        ],
        "matrix_entries": entries,
        "system_vectors": vectors,
        "grid_lines": grid_lines + grid_lines[::3],
        "train_requests": list(enumerate(_OPTION_TEXTS)),
        "embeddings": _make_embeddings(rng),
        "lineitem": _make_line_items(rng),
    }
    shuffled = {
        name: [rows[k] for k in rng.permutation(len(rows))]
        for name, rows in tables.items()
    }
    return write_tables(output_dir, shuffled)


_OPTION_TEXTS = [
    None,
    "-s 1 -w1 2 -w1 1.5 -w9 4 -B 0.5",
    "-s 3 -e 0.01 -B 0",
    "-s 4 -w-1 3 -B 1",
    "-s 5 -c 2 -q",
    "-s 6 -c 0.001",
    "-s 7 -e 2",
    "-s 12 -p 0.25 -w1 2",
    "-s 13 -p 1000",
    "-s 13 -B 3 -e 0.02",
    "-w1 0",
    "-v 3",
    "-v 2 -s 11",
    "-v 2 -s 11 -B 1",
    "-s 8",
    "-c",
]


def _enumerate_lines(text: str) -> list[tuple[int, str]]:
    return list(enumerate(text.split("|"), 1))


def _make_examples(rng: np.random.Generator) -> list[tuple]:
    true_weights, rows = rng.normal(size=(3, 13)), []
    for n in range(90):
        indices = np.flatnonzero(rng.random(12) < 0.4) + 1
        values = np.round(rng.normal(size=len(indices)) * (5 if n == 11 else 0.5), 3)
        z = true_weights[:, indices] @ values + rng.normal(size=3) * 0.3
        labels = [
            1 if z[0] > 0.2 else -1,
            (2, 3, 7)[z.argmax()],
            float(np.round(z[1] + 1, 3)),
        ]
        if n % 9 < 3:
            labels[n % 9] = None
        origin = ("hub", "hub", "Hub", "", None)[n % 5]
        rows.append(
            (3 * n - 40, origin, *labels, list(zip(indices.tolist(), values.tolist())))
        )
    return rows + [
        (2**62, "lonely", 1, 2, 0.1234565, []),
        (501, "one label", -1, 3, -0.0, [(2, 0.0), (40, 0.0), (2_000_000_000, 1.5e-5)]),
        (502, "one label", -1, 7, 12.5, [(1, 0.5), (3, 1e-300)]),
        (503, *rows[4][1:]),
    ]


def _make_example_lines(examples: list[tuple]) -> list[tuple]:
    file_names = ("b/part é.txt", "B.txt", "_hidden:50%+.txt")
    lines = [
        ("a.txt", line_no, text) for line_no, text in enumerate(EDGE_CASE_LINES, 1)
    ]
    for n, (*_, response, features) in enumerate(examples[:90]):
        label = np.sign(round(response or 0) - 1)
        text = " ".join([str(label), *(f"{idx}:{val}" for idx, val in features)])
        lines.append((file_names[n % 3], 1 + n // 3 + 5 * (n > 50), text))
    lines += [
        ("B.txt", 90, EDGE_CASE_LINES[0]),
        ("all bad.txt", 4, "x"),
        ("zero.txt", 1, "1 0:0 x"),
    ]
    lines.append(
        ("zero.txt", 2, "1 " + " ".join(f"{i}:0.0001" for i in range(1, 1500)))
    )
    timestamped = [
        (*line, _BASE_TIMESTAMP + timedelta(hours=n)) for n, line in enumerate(lines)
    ]
    return timestamped + timestamped[::4] + [timestamped[2]] * 60


def _make_feature_cells(examples: list[tuple]) -> list[tuple]:
    cells = [
        (idx * 7_000_000_011 - 2**35, row_id, val)
        for row_id, *_, features in examples[:80]
        for idx, val in features
    ]
    boundary_cells = [(2**63 - 1, -31, 1.0), (-(2**63), -31, 0.5), (0, -28, 0.25)]
    dirty_cells = [
        (5, -31, 0.5),
        (5, -31, -0.5),
        (6, -31, None),
        (7, -31, 0.0),
        (8, 999, 1.0),
    ]
    return cells + cells[::10] + boundary_cells + dirty_cells


def _make_models(rng: np.random.Generator) -> tuple[list[tuple], list[tuple]]:
    specs = [("binary", solver, [1, -1][:: (-1) ** solver]) for solver in range(8)]
    specs += [("multiclass", solver, [7, 2, 3]) for solver in (0, 4, 6)]
    specs += [("multiclass", 2, [3, 5, 2, 1]), ("multiclass", 5, [20, 21, 22])]
    specs += [("regression", solver, []) for solver in (11, 12, 13)]
    models, weights = [], []
    for n, (task, solver, labels) in enumerate(specs):
        nr_class = max(len(labels), 2)
        nr_feature = 5 + n % 9
        bias = (1.0, -1.0, 0.0, 2.5)[n % 4]
        models.append(
            (
                n,
                f"m{n}",
                task,
                solver,
                nr_class,
                labels,
                nr_feature,
                bias,
                0.5 + n % 3,
                0.25,
            )
        )
        for class_pos in range(1 if nr_class == 2 and solver != 4 else nr_class):
            for idx in range(1, nr_feature + 1 + (bias >= 0)):
                if n not in (1, 12) and rng.random() < 0.8:
                    weights.append(
                        (n, class_pos, idx, rng.normal() * 3 * (idx % 5 > 0))
                    )
    return models, weights


def _requests(examples: list[tuple], n_models: int) -> list[tuple]:
    rows = []
    for n, (_, _, *labels, features) in enumerate(examples * 2):
        model_id = n % (n_models + 2)
        label = labels[0 if model_id < 8 else 1 if model_id < 13 else 2]
        sent_at = _BASE_TIMESTAMP + timedelta(minutes=17 * n)
        request_features = features[::-1] if n % 11 else None
        rows.append(
            (
                n,
                model_id if model_id <= n_models else None,
                sent_at,
                label,
                request_features,
            )
        )
    return rows + rows[::5] + [rows[3]] * 90


def _make_linear_systems(rng: np.random.Generator) -> tuple[list[tuple], list[tuple]]:
    arrowhead = np.diag(np.arange(2.0, 22.0))
    arrowhead[0, 1:] = arrowhead[1:, 0] = 0.25
    arrowhead += np.diag(np.full(19, -0.5), 1) + np.diag(np.full(19, -0.5), -1)
    matrices = {
        1: arrowhead,
        2: [[2, 1], [1, 2]],
        3: [[2, 1], [1.001, 2]],
        4: [[1, 1], [1, 1]],
        5: [[1, 0], [0, -1]],
        6: [[1, 3], [3, 1]],
        7: [[4]],
        8: [[3, 1], [1 + 1e-12, 3]],
    }
    entries = [(9, 1, 1, 1.0), (9, 1, 2, 0.0), (1, 3, 30, None)]
    vectors = []
    for system_id, matrix in matrices.items():
        for (i, j), v in np.ndenumerate(np.array(matrix, float)):
            entries += [(system_id, 3 * i + 3, 3 * j + 3, v / 2)] * (2 if v else 0)
        for i in range(len(matrix) + 1):
            b, x = np.round(rng.normal(size=2), 2)
            vectors.append(
                (
                    system_id,
                    3 * i + 3,
                    None if system_id == 2 else b,
                    None if i == 5 else x,
                )
            )
    vectors += [
        (system_id, i, float(i), None) for system_id in MATRIX_FILES for i in (1, 2, 9)
    ]
    return entries, vectors


def _make_embeddings(rng: np.random.Generator) -> list[tuple]:
    rows = [
        (n, (rng.normal(size=3 + n % 2) + n % 3).tolist(), n % 3) for n in range(40)
    ]
    edge_cases = [
        None,
        [],
        [0.0, 1.0, 0.0, 0.0, 0.0],
        [1.0, None],
        [math.nan] * 9,
        [math.inf, -0.0, 2.0],
    ]
    return (
        rows
        + [(100 + n, vector, 1) for n, vector in enumerate(edge_cases)]
        + [(200, [1.0], None)]
    )


def _make_line_items(rng: np.random.Generator) -> list[tuple]:
    rows = [
        (
            n // 3,
            n % 2,
            n % 50,
            900 * n,
            n % 4 / 40,
            0,
            "R" if rng.random() < n / 90 else "A",
        )
        for n in range(90)
    ]
    edge_cases = [(1, 1, 1.0, 1.0, 0.1, 0.0, "r"), (1, 1, 1.0, 1.0, 0.1, 0.0, None)]
    edge_cases += [
        (1, None, qty, 1.0, 0.1, 0.0, "R") for qty in (2.0, None, math.nan, math.inf)
    ]
    return rows + rows[:5] + edge_cases
