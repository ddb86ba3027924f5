"""Edge-case test tables. All names, pages and malformed lines are synthetic."""

from math import inf, nan

import numpy as np

from tests.tables import (
    utc_timestamp,
    make_school_page,
    job,
    make_profile,
    make_education,
)

ALDER = "Alder College"
BIRCH = "Birch University"
CEDAR = "Cedar School"

DURATION_TEXTS = [
    *(
        "1 year",
        "11 months",
        "14 months",
        "2 years 3 months",
        "0 years 0 months",
        "3\n  years",
    ),
    *(
        "10+ years",
        "3 yrs",
        "less than a year",
        "1.5 years",
        "2 Years",
        "2\xa0years",
        "３ years",
    ),
    *(
        "2147483647 years 2147483647 months",
        "2147483648 years 1 month",
        "0000000000002 years",
    ),
    *("5 months 1 year", "7\x0byears", "4years", "-3 years", "", " ", None),
]
TITLES = [
    *(
        "Engineer",
        "engineer",
        " Engineer ",
        "Senior Engineers",
        "Managers, managing & managed",
    ),
    *(
        "C++/C# dev.",
        "Sales\xa0Manager",
        "İSTANBUL",
        "ΟΔΟΣ ΟΔΟΣ",
        "café café",
        "营业经理 🚀",
    ),
    *("ran running run", "x²  ½", "sales " * 400, "\t", "\xa0", "", "   ", None),
]
EMPLOYERS = ["acme", "tiny", "open", "vague", "shrunk", "Acme", "nowhere", "", None]

DUPLICATE_PROFILE = make_profile(
    1,
    [job("3 years"), job("4 months")],
    make_education(ALDER),
    utc_timestamp(3),
    about="Sales, sales!",
)

PROFILES = [
    *[DUPLICATE_PROFILE] * 3,
    make_profile(
        1,
        [job("1 year", "Manager")],
        make_education(BIRCH),
        utc_timestamp(12, 1),
        current_company_id="tiny",
    ),
    make_profile(
        2,
        [job()],
        make_education(ALDER, ALDER, BIRCH, None),
        utc_timestamp(11, 30, 23, 59, 59),
        about="",
    ),
    make_profile(
        2,
        None,
        make_education(CEDAR),
        utc_timestamp(12, 5),
        current_company_id="tiny",
        about="unheard words",
    ),
    make_profile(3, [], make_education(ALDER), current_company_id="tiny"),
    make_profile(4, [job()], None, current_company_id="acme"),
    make_profile(5, [job()], [], about="engineers run " * 3_000),
    make_profile(6, None, None),
    make_profile(7, [None], [None], recommendations_count=-2),
    make_profile(
        8,
        [job(duration) for duration in DURATION_TEXTS],
        make_education(BIRCH),
        recommendations_count=3,
    ),
    make_profile(
        9,
        [job("5 months", text, text) for text in TITLES],
        make_education(CEDAR, "alder college"),
    ),
    make_profile(
        10,
        [job(f"{n} years", company_id=c) for n, c in enumerate(EMPLOYERS)],
        make_education(" ", ""),
    ),
    make_profile(
        11,
        [job("2 years", duration_short="1 month"), None, job()],
        make_education("Dear", "New"),
    ),
    make_profile(
        12,
        [job("6 months")] * 2,
        make_education("Faint", "Blank"),
        recommendations_count=10**9,
    ),
    make_profile(
        13,
        [job(f"{n} months") for n in range(200)],
        make_education("Edge", f" {ALDER}"),
        utc_timestamp(12, 31),
    ),
    make_profile(
        14,
        [job()],
        make_education("New", "Refused", ALDER, "Waiting"),
        utc_timestamp(1, 1),
    ),
    make_profile(-15, [job("1 year", company_id="open")], make_education("Blank")),
]

SCHOOL_STATS = [
    *[(ALDER, 20_000.0, 0.3, 0.5)] * 2,
    (BIRCH, 30_000.0, 0.7, None),
    (BIRCH, nan, inf, 0.25),
    (CEDAR, None, 0.0, -inf),
    ("Dear", 3e9, -0.01, 1.5),
    ("Faint", 9_999_999.0, 0.0005, 0.001),
    ("Edge", 1e7, 1.0, 0.9),
    ("Blank", None, None, None),
    ("Blank", nan, None, inf),
    *[("Unattended", 1.0, 0.1, 0.1)] * 2,
    (None, 5.0, 0.5, 0.5),
    (None, None, None, None),
    ("", 7.0, 0.7, 0.7),
    (' "Quoted", \\ padded\nécole ', 1e-320, 1 / 3, 5e-05),
]

SCHOOL_WORKLIST = list(
    enumerate(
        [
            ALDER,
            "New",
            None,
            "",
            "New",
            "new",
            "Refused",
            "Waiting",
            *[" Edge", BIRCH] * 7,
        ],
        -3,
    )
) + [(2**62, "Last"), (2**62 + 1, CEDAR)]

SCHOOL_PAGES = [
    (1, "New", utc_timestamp(1, 31, 23, 59), make_school_page("$10K", "10%", "10%")),
    (2, "New", utc_timestamp(2, 1), make_school_page("$20K", "20%", "20%")),
    *[(3, "New", utc_timestamp(2, 1), make_school_page("$30K", "––", None))] * 2,
    (4, "Refused", utc_timestamp(2, 2), "<h1>Please wait</h1>"),
    (5, ALDER, utc_timestamp(2, 3), make_school_page(None, "85,5%", "45%")),
    (6, "Unlisted", utc_timestamp(3, 1), None),
    (7, BIRCH, utc_timestamp(3, 1), ""),
    (8, "new", utc_timestamp(3, 2), make_school_page("", "n/a", "9%")[:-7]),
]

CSV_LINES = [
    "University,Avg Cost After Aid,Graduation Rate,Acceptance Rate",
    '"University",Avg Cost After Aid,"Graduation Rate",Acceptance Rate',
    "university,Avg Cost After Aid,Graduation Rate,Acceptance Rate",
    *("A,1,0.5,.5", "A,,,", 'A,––,"––",""', "A,-1.,+2e3,5E-05", 'A,"1",2,3', " ,1,2,3"),
    *(
        '"A, ""B""",1,2,3',
        'A "B",1,2,3',
        '"A\\",1,2,3',
        '"""",1,2,3',
        "University,1,2,3",
    ),
    *(
        "",
        ",,,",
        ",1,2,3",
        '"",1,2,3',
        "A,1,2",
        "A,1,2,3,",
        "A,1,2,3B,1,2,3",
        "A,1,2,3\r",
    ),
    *('"A,1,2,3', '"A"x,1,2,3', ' "A,B",1,2,3', 'A,1,2,"3', '"A"",1,2,3', "A,1,2,3\n"),
    *(
        "A, 1,2,3",
        "A,85%,2,3",
        "A,NaN,2,3",
        "A,1e999,2,3",
        "A,1d,2,3",
        "A,0x1,2,3",
        "A,１,2,3",
    ),
    *("A,.,2,3", "A,-,2,3", "A,1e,2,3", "A,--,2,3", 'A,"1,000",2,3'),
]

COMPANY_SIZES = [
    *(
        " 11 - 50 employees",
        "51–200",
        "10,001+ employees",
        "5-",
        "5-x",
        "0-1",
        "7 or 8",
        "+5",
    ),
    *(
        "999999999-1234567890",
        "1234567890",
        "1,2,3",
        "about 50",
        "\t5",
        "５",
        "Myself only",
        "",
    ),
]

COMPANIES = [
    *[("acme", utc_timestamp(5), "Acme", "1,001-5,000 employees", "Tools")] * 2,
    ("acme", utc_timestamp(1), "Old Acme", "1 employee", None),
    ("tiny", utc_timestamp(), "Tiny", "2 employees", None),
    ("open", utc_timestamp(), None, "11+", None),
    ("vague", utc_timestamp(), "Vague", "many", None),
    ("shrunk", utc_timestamp(1), "Shrunk", "51-200 employees", None),
    ("shrunk", utc_timestamp(2), "Shrunk", None, None),
    *[
        (f"size-{i}", utc_timestamp(), "Sized", size, None)
        for i, size in enumerate(COMPANY_SIZES)
    ],
]

CANDIDATES = [
    (
        1,
        utc_timestamp(1),
        "acme",
        "Engineer",
        "Acme",
        [job(), None, job("x")],
        make_education(ALDER, BIRCH),
        4,
    ),
    (
        1,
        utc_timestamp(1),
        "acme",
        "Engineer",
        "Acme",
        [job(), None, job("x")],
        make_education(ALDER, BIRCH),
        4,
    ),
    *[
        (n, utc_timestamp(n), "acme", "Manager", "Acme", None, None, None)
        for n in range(2, 9)
    ],
    (9, utc_timestamp(), None, "Sales", "Acme", [], [], 0),
    (10, utc_timestamp(), "tiny", " ", "Tiny", [job()], make_education(ALDER), 1),
    (11, utc_timestamp(), "tiny", "Engineer", None, [job()], [None], 1),
    (
        12,
        utc_timestamp(),
        "tiny",
        "Engineer",
        "Tiny",
        [job()],
        make_education("Dear"),
        1,
    ),
    (
        13,
        utc_timestamp(),
        "open",
        "\t",
        "unheard",
        [job("9999999 years")],
        make_education(CEDAR),
        1,
    ),
    (
        14,
        utc_timestamp(),
        "open",
        "\t",
        "unheard",
        [job("1 month")],
        make_education(CEDAR),
        1,
    ),
]

OUTCOMES = [
    *[
        ("ties", s, label)
        for s in (0.0, -0.0, 0.07, 0.29, 0.5, 1.0)
        for label in (0, 1, 1)
    ],
    *[("close", 0.5 + n * 1e-16, n % 3 % 2) for n in range(30)],
    *[
        ("edges", np.nextafter(n / 100, toward), n % 2)
        for n in range(101)
        for toward in (-1, n / 100, 2)
    ],
    *[("stayers", 0.9, 1), ("Stayers", 0.2, 0)],
    *[("broken", score, 1) for score in (None, nan, inf, 55.0, -0.1)],
    *[("broken", 0.5, label) for label in (None, -1, 2)],
]
TIMESTAMPS = [
    utc_timestamp(1, 31, 23, 59, 59),
    utc_timestamp(2, 1),
    utc_timestamp(2, 1, 12),
]
PREDICTIONS = [
    (i, model, TIMESTAMPS[i // 2 % 3], score, label)
    for i, (model, score, label) in enumerate(OUTCOMES)
]


def _make_word_vectors(words, dim):
    vectors = np.random.default_rng(dim).normal(size=(len(words), dim))
    return list(zip(words, vectors.tolist()))


DICTIONARIES = {
    "lemma_forms": [
        *[("engineers", "engineer"), ("managers", "manager"), ("Engineer", "never")],
        *[("managing", "manage"), ("managed", "manage"), ("sales", "sales")],
        *[("ran", "running"), ("running", "run"), ("dev", "developer")],
    ],
    "word_vectors": _make_word_vectors(
        ["engineer", "manager", "sales", "acme", "run", "dev", ",", "i"], 100
    ),
    "word_vectors_300": _make_word_vectors(["engineer", "manage", "café", "οδος"], 300),
}

TABLES = {
    "profiles": PROFILES,
    "candidates": CANDIDATES,
    "companies": COMPANIES,
    "school_worklist": SCHOOL_WORKLIST,
    "school_pages": SCHOOL_PAGES,
    "school_stats": SCHOOL_STATS,
    "school_csv_lines": [
        (i, "collector.csv", line) for i, line in enumerate(CSV_LINES)
    ],
    "prediction_log": PREDICTIONS + PREDICTIONS[::7],
    **DICTIONARIES,
}
