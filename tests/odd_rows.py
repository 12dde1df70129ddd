"""Small synthetic test tables with nulls, duplicates, ties, malformed values and boundary values."""

import itertools
import random

from marlstone.sources.tables import EMBEDDING_SIZE

TEXTS = [
    None,
    "",
    " \t\u00a0",
    " The <b>CARS</b> jumped!",
    "a < b, but\nc > d <i\n>not</i> cars",
    "The 2 cables <b>didn't</b> work_out ²³ 12x",
    "Crème BRÛLÉE \u2003 日本語 😀😀 𝒜𝒜 better",
    "<<<< unclosed <",
    'NA "quoted", back\\',
    "null",
    "line\r\nbreak\rreturn\n",
    "cars jumped " * 140,
]

_MARKER = "var marker_0a1f = L.marker([-1.50, 103],{}).addTo(group);"
_EMBEDDING_SUFFIX = " 0.25" * (EMBEDDING_SIZE - 1)
_LINES = {
    "map": [
        "",
        _MARKER,
        _MARKER * 3,
        _MARKER[:35],
        _MARKER.replace("0a1f", "0A1F"),
        _MARKER.replace("103", "1e3"),
    ],
    "ratings": [
        "1\t1\t5\t10",
        "1\t1\t5\t10",
        "1\t900\t3.50\t",
        "2\t901\t\t7",
        "",
        "1\t2\t3",
        "1\t2\t3\t4\t",
        "\t\t\t",
        "1\t2\t3.\t4",
        " 1\t2\t3\t4",
        "1\t" + "9" * 19 + "\t3\t4",
        "1\t٢\t3\t4",
    ],
    "vectors": [
        "header" + _EMBEDDING_SUFFIX + " 1",
        "null" + _EMBEDDING_SUFFIX + " -1e-05",
        '"' + _EMBEDDING_SUFFIX + " 2",
        _EMBEDDING_SUFFIX + " 2",
        "été" + _EMBEDDING_SUFFIX + " nan",
        "short" + _EMBEDDING_SUFFIX,
        "trailing" + _EMBEDDING_SUFFIX + " ",
        "",
    ],
}


def _make_ratings(rng: random.Random) -> list[tuple]:
    rows = [
        (user, item, rng.choice([1.0, 2.0, 3.0, 4.0, 5.0]), rng.choice([None, user]))
        for item, user_count in {
            1: 130,
            2: 101,
            3: 100,
            4: 60,
            5: 60,
            6: 2,
            7: 1,
            8: 5,
            99: 3,
        }.items()
        for user in range(user_count)
    ]
    constant_ratings = [(user, 9, 3.0, 1) for user in range(120)]
    return [
        *rows,
        *rows[:20],
        *constant_ratings,
        (0, 1, 1.0, 5),
        (1, 1, None, 999),
        (1, 10, None, None),
    ]


def _make_population(rng: random.Random) -> list[tuple]:
    groups = [
        "Total Residents",
        "Total Male Residents",
        "Total Female Apes",
        "Apes",
        "Bees",
        "bees",
        "Other Residents",
    ]
    counts = [
        "na",
        "-",
        "",
        None,
        "0",
        "5",
        "5",
        "5",
        "10",
        "007",
        "-3",
        " 4",
        "4\n",
        "1" * 13,
    ]
    keys = itertools.product([1, 2, 3], [2001, 2002, 2005], groups, ["young", "old"])
    single_year = (4, 2001, "Apes", "old", "3")
    year_without_groups = (3, 2009, groups[-1], "old", "1")
    return [
        *((*key, rng.choice(counts)) for key in keys),
        single_year,
        year_without_groups,
    ]


def _make_faults(rng: random.Random) -> list[dict]:
    choices = {
        "status": ["ACC", "DIF", "INP"],
        "msn": [1, 2, 3, 4],
        "creation_date": [
            None,
            "2019-02-30",
            "2019-2-3",
            "14/06/2019",
            "2019-03-01",
            "2019-12-31",
            "2019-06-01 ",
        ],
        "product_type": [None, "b", "B", "", 'v1.`2`, "x"'],
        "disposition": ["Acceptable as is", "Acceptable as is with work"],
        "factory_code": ["X"],
        "side": [None, "LEFT", "LEFT SIDE", "RIGHT SIDE", "left"],
        "frame_from": [None, 1.5, -2.0, 7.0],
        "frame_to": [None, "061A", "61", "tbd", "7AA", "8", "A"],
        "cross_from": [None, 3.0],
        "fault_code_description": [
            "Dent near THE spar, 12 x_1",
            "dent",
            "É" * 2,
            *["scratch scratch"] * 60,
        ],
        "cause_code": [None, "p", "q", "other"],
    }
    return [
        {name: rng.choice(values) for name, values in choices.items()}
        | {"fault_no": i, "fault_code": "FG"[i >= 200]}
        for i in range(399)
    ]


def _make_documents(rng: random.Random) -> list[tuple]:
    term_vectors = [
        [],
        [(0, 1.0)],
        [(0, 0.05)],
        [(0, 0.6), (1255, 0.8)],
        [(0, 0.61), (1255, 0.79)],
        [(term, 1.0) for term in range(0, 300, 3)],
        [(term, 0.8) for term in range(0, 300, 3)],
        *(
            [
                (term, rng.choice([0.2, 0.5]))
                for term in sorted(rng.sample(range(12), 3))
            ]
            for _ in range(25)
        ),
    ]
    disjoint_doc = (150, [(77, 1.0)], None)
    return [
        *(
            (i, rng.choice(term_vectors), rng.choice([None, None, 0, 1, 4]))
            for i in range(150)
        ),
        disjoint_doc,
    ]


def _scores(rng: random.Random) -> list[tuple]:
    class_probabilities = [
        None,
        [0.1] * 10,
        [0.0, 0.5, 0.5] + [0.0] * 7,
        [0.0] * 9 + [1.0],
    ]
    rows = []
    for case_id, model in itertools.product(range(40), "ab"):
        score = rng.choice([None, 0.0, 0.35, 0.5, 0.57, 35 * 0.01, 0.999, 1.0])
        rows += [
            (case_id, "binary", model, rng.choice([None, 0.0, 1.0]), score, None),
            (
                case_id,
                "multiclass",
                model,
                rng.choice([None, 0.0, 1.0, 5.0]),
                None,
                rng.choice(class_probabilities),
            ),
            (case_id, "regression", model, rng.choice([None, -1.0, 2.5]), score, None),
        ]
    single_row_models = [
        (1, "binary", "one class", 0.0, 0.2, None),
        (1, "regression", "one case", 1.0, 2.0, None),
    ]
    return rows + rows[::7] + single_row_models


def make_edge_case_tables() -> dict[str, list]:
    """Return edge-case rows for every table, keyed by table name."""
    rng = random.Random(0)
    flags = [None, True, False]
    bits = [0.0, 1.0] * 4 + [None]
    prices = [None, 0.0, 1.0, 3e6, 3e6 + 1, 3e5]
    words = [
        "red",
        "blue",
        "Blue",
        "man",
        "woman",
        "boy",
        "orb",
        "ball",
        "hockey",
        "short",
        "a_b",
        "x1",
        "null",
        "été",
    ]
    vectors = [
        [rng.randint(-2, 2) / 10 for _ in range(EMBEDDING_SIZE)] for _ in range(6)
    ]
    titles = [
        "One",
        "one",
        "One ",
        "Shared",
        "Shared",
        "😀",
        "\uffff",
        None,
        "Constant",
        "Unrated",
    ]
    return {
        "ratings": _make_ratings(rng),
        "titles": list(enumerate(titles, start=1)),
        "population": _make_population(rng),
        "landed_lines": [
            (file_id, kind, line_no, line)
            for file_id, (kind, lines) in enumerate(_LINES.items())
            for line_no, line in enumerate(lines, start=1)
        ],
        "faults": _make_faults(rng),
        "products": [
            (
                f"P{i}",
                i % 2,
                *map(
                    rng.choice,
                    (TEXTS, TEXTS, TEXTS, [None, 2.0], prices, flags, flags, TEXTS),
                ),
            )
            for i in range(80)
        ],
        "reviews": [
            (
                i,
                text,
                text,
                True,
                i,
                3.0,
                rng.choice([None, 1.0]),
                rng.choice([None, 0, 1]),
                rng.choice([None, 1]),
            )
            for i, text in enumerate(TEXTS * 6)
        ],
        "lexicon": [
            ("the", "DT", None, True, False),
            ("not", "RB", None, True, True),
            ("cars", None, (None, "career", "car", None), False, False),
            ("jumped", "VBD", (None, "jump", None, None), False, False),
            ("better", "JJR", (None, None, "bet", None), False, False),
        ],
        "word_vectors": [
            (word, rng.choice(vectors)) for word in [*words, "cars", "!", "<unk>"]
        ],
        "term_docs": _make_documents(rng),
        "deliveries": [
            (
                3 * i,
                *map(rng.choice, (bits, bits, [1.1, 2.1, 3.1, 4.0, 6.0], bits, bits)),
            )
            for i in range(120)
        ],
        "model_scores": _scores(rng),
    }
