"""Small edge-case test tables. All text is synthetic, and malformed values are intentional."""

import math
import random

from tests.support import (
    HEADER,
    timestamp_at,
    make_comment,
    csv_content,
    make_comment_file,
)
from tonesieve.schema import IDENTITY_SCORES, TYPE_SCORES
from tonesieve.specs import MODELS

IDS = [
    None,
    "",
    " 7",
    "-7",
    "x7",
    "٣",
    "id",
    "2. and so",
    "007",
    "7",
    "7 ",
    "9" * 30,
    "5000000",
    "12000000",
]

SCORES = [
    *[None, "0.0"] * 6,
    *[
        "",
        "n/a",
        "0,7",
        "70%",
        "NaN",
        " NaN ",
        "-1.0",
        "-0.0",
        "7.",
        ".25",
        "+0.6",
        "5e-1",
        "\t0.5\n",
        "0.5",
    ],
    *["0.49999", "1", "1.5", "8.3E-4"],
]

TEXTS = [
    *[
        None,
        "",
        " ",
        " \t\r\n",
        "the",
        "The THE the,",
        " A b, ",
        "a  b\tc\vd\fe\r\nf",
        "don’t don't",
    ],
    *[
        "no\u00a0break em\u2003space",
        "CAFÉ café cafe\u0301",
        "ЮМФШ 搨戜 😡 ～",
        'say "vlor, zam"',
        '"',
        '""',
    ],
    *[
        "back\\slash\\",
        "\ufeffmarked",
        "non\uffffcharacter",
        "nul\0byte",
        "line\n5,0.9,fake record",
    ],
    *[
        "zolre " * 1500,
        "quardi sedurtar donu",
        "donu quardi sedurtar",
        "#hash",
        "trailing\r",
        "x" * 300,
    ],
]


def make_annotated_comments(count: int, seed: int) -> list[dict]:
    """Generate comments with malformed ids, scores and texts, duplicate rows, and skew on one id and article."""
    rng = random.Random(seed)
    rows = []
    for _ in range(count):
        score_pool = rng.choice(
            [None, None, None, ["n/a", "-1"], [None], ["0.0"], ["0.5", "0.0"]]
        )
        scores = {
            name: rng.choice(score_pool or SCORES)
            for name in TYPE_SCORES + IDENTITY_SCORES
        }
        comment_id = rng.choice(["1", rng.choice(IDS), str(rng.randrange(400))])
        article_id = rng.choice(
            ["hot", "hot", None, "", " 5", "5", str(rng.randrange(30))]
        )
        row = make_comment(
            comment_id,
            rng.choice(SCORES[8:]),
            rng.choice(TEXTS),
            article_id=article_id,
            **scores,
        )
        rows += [row] * rng.choice([1, 1, 1, 2])
    return rows


def make_comment_files() -> list[dict]:
    """Generate CSV files that are well-formed, empty, redelivered, ragged or truncated."""
    first_csv = csv_content(make_annotated_comments(40, seed=2))
    return [
        make_comment_file(1, first_csv, minutes=50),
        make_comment_file(
            2, csv_content(make_annotated_comments(40, seed=3), "\r\n"), minutes=50
        ),
        make_comment_file(
            3,
            csv_content(make_annotated_comments(20, seed=4)).removesuffix("\n"),
            minutes=10,
        ),
        make_comment_file(4, first_csv, minutes=20),
        make_comment_file(5, ""),
        make_comment_file(6, HEADER),
        make_comment_file(7, f"{HEADER}\r\n\r\n\n"),
        make_comment_file(
            8,
            f'{HEADER}\n\n500,0.9\n501,0.9,wide{",x" * 60}\n,,\n""\n \n502,0.1,"cut, \n""off',
        ),
        make_comment_file(9, f'{HEADER}\n503,0.9,"'),
        make_comment_file(10, f'{HEADER}\n504,0.9,"ends in a quote""'),
        make_comment_file(11, f'{HEADER}\r\n505,0.9,"open\r\n'),
        make_comment_file(
            12,
            f'{HEADER}\n1,,the latest record for id 1 has no target\n506,0.9,""\n',
            minutes=99,
        ),
    ]


def incoming_comments() -> list[dict]:
    """Generate comment versions with tied timestamps, nulls, duplicates and rows either side of the late cutoff."""
    rng = random.Random(5)
    rows = []
    for _ in range(300):
        created_offset = rng.choice([0, 59.999, 60, 61, 10_000, 20_000])
        repetitive_text = f"w{rng.randrange(60)} " * rng.choice([3, 200])
        row = {
            "id": rng.choice([1, rng.randrange(-3, 90), rng.randrange(4) * 3_000_000]),
            "comment_text": rng.choice([rng.choice(TEXTS), repetitive_text]),
            "publication_id": rng.choice([None, 1, 1, 2]),
            "article_id": rng.choice([None, 1, 1, 1, 2]),
            "created_date": rng.choice([None, *[timestamp_at(created_offset)] * 9]),
            "received_at": timestamp_at(
                created_offset + rng.choice([-5, 0, 60, 60.001, 9_000])
            ),
        }
        rows += [row] * rng.choice([1, 1, 1, 3])
    return rows


def holdout_pairs() -> list[dict]:
    """Generate predictions with nulls, NaN, tied probabilities, an unknown model, and models with one or no class."""
    rng = random.Random(6)

    def make_prediction(
        run_id: int, model: str, label: float | None, prediction: float | None
    ) -> dict:
        return {
            "comment_id": rng.randrange(25),
            "run_id": run_id,
            "model": model,
            "publication_id": rng.choice([None, 1, 1, 2]),
            "label": label,
            "prediction": prediction,
            "probability": rng.choice(
                [None, math.nan, 0.0, -0.0, 0.15, 0.35, 0.5, 1.0, 1.5, rng.random()]
            ),
            "scored_at": timestamp_at(rng.randrange(500)),
        }

    model_names = [spec.name for spec in MODELS] + ["svm_target"]
    classes = [None, math.nan, 0.0, 0.0, 0.0, -0.0, 1.0, 1.0, 2.0, 10.0]
    rows = [
        make_prediction(
            rng.choice([1, 2]),
            rng.choice(model_names),
            rng.choice(classes),
            rng.choice([*classes, 7.0]),
        )
        for _ in range(900)
    ]
    rows += [make_prediction(3, "lr_target", 1.0, 0.0) for _ in range(8)] + [
        make_prediction(3, "rf_target", 0.0, 0.0)
    ] * 120
    return rows + [
        make_prediction(3, "rf_type", None, 1.0),
        make_prediction(4, "svm_target", 1.0, 1.0),
    ]


def fold_pairs() -> list[dict]:
    """Generate cross-validation predictions where hyperparameter sets tie and the best one is missing a fold."""
    rng = random.Random(7)
    classes = [None, math.nan, 0.0, 0.0, 1.0, 2.0]
    outcomes = [(i % 3, rng.choice(classes), rng.choice(classes)) for i in range(40)]
    param_grid = [
        ("lr_type", 10, 0.01),
        ("lr_type", 10, 0.1),
        ("lr_type", 100, 0.1),
        ("rf_type", 100, None),
    ]
    rows = [(*params, *outcome) for params in param_grid for outcome in outcomes]
    rows += [("lr_type", 1000, 0.1, fold, 1.0, 1.0) for fold in (0, 1)] + [
        ("rf_type", 100, 0.0, 0, 1.0, 1.0)
    ]
    columns = ("model", "num_features", "reg_param", "fold", "label", "prediction")
    return [{"comment_id": 1, "run_id": 1, **dict(zip(columns, row))} for row in rows]


def make_fact_tables() -> dict[str, list[dict]]:
    """Return the rows of every non-static table, keyed by table name."""
    return {
        "raw_comments": make_annotated_comments(400, seed=1),
        "comment_files": make_comment_files(),
        "incoming_comments": incoming_comments(),
        "holdout_pairs": holdout_pairs(),
        "fold_pairs": fold_pairs(),
    }
