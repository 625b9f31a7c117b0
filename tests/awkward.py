"""Small datasets that are dense in edge cases. All data, including the corrupted text, is synthetic."""

import json
import random
from datetime import date, datetime, timedelta

NAN, INFINITY = float("nan"), float("inf")
HEADER = "student id,gender,lunch,parental level of education,test preparation course,math score,reading score,writing score"
LEVELS = ["high school", "master's degree", "bachelor's degree", "some college"]
EDGE_CASE_LEVELS = [
    None,
    "",
    " ",
    "HIGH SCHOOL\N{NO-BREAK SPACE}",
    "master’s degree",
    "ŻŁOBEK",
    "\tsome college",
    "😀" * 900,
]
EXAM_DATES = [
    None,
    date(2023, 12, 31),
    date(2024, 1, 1),
    date(2024, 2, 15),
    date(2024, 4, 16),
]


def build_datasets():
    rng = random.Random(7)
    return {
        "student_results": student_results(rng),
        "student_csv_files": make_file_records(make_csv_texts()),
        "student_json_files": make_file_records(make_json_texts()),
        "parent_demographics": parent_demographics(),
        "watchlist": watchlist(),
        "market_responses": market_responses(),
        "market_wide": market_wide(rng),
        "market_bars": market_bars(rng),
    }


def student_results(rng):
    def random_score():
        return rng.choice(
            [None, -1, 0, 80, 81, 100, 101, 2**31 - 1, *rng.sample(range(101), 20)]
        )

    records = [
        {
            "record_id": record_id,
            "student_id": rng.choice([None, *range(40)]),
            "school_id": rng.choice([None, 1, 1, 1, 2, 3, record_id + 1000]),
            "gender": rng.choice(
                ["female", "male", "female", "male", "Female ", "", None]
            ),
            "lunch": rng.choice(["packed", "subsidised", None]),
            "parental_level_of_education": rng.choice(LEVELS * 4 + EDGE_CASE_LEVELS),
            "test_preparation_course": rng.choice(
                ["none", "finished", "none", "finished", "None", None]
            ),
            "math_score": random_score(),
            "reading_score": random_score(),
            "writing_score": random_score(),
            "exam_date": rng.choice(EXAM_DATES),
            "uploaded_at": datetime(2024, rng.choice([1, 3, 5, 6]), 1)
            - timedelta(microseconds=rng.randrange(2)),
        }
        for record_id in range(-5, 600)
    ]
    base_record = {
        "uploaded_at": datetime(2024, 2, 1),
        "parental_level_of_education": "tied",
    }
    records += [
        base_record
        | {"record_id": 700 + i, "math_score": -(i == 0), "reading_score": 3 * (i == 0)}
        for i in range(20)
    ]
    records.append(
        base_record | {"record_id": 800, "parental_level_of_education": "unscored"}
    )
    return records + rng.choices(records, k=80)


def parent_demographics():
    demographics = [
        ("high school", "Łęki", "Dolne", 5001),
        ("some college", "Łęki", "Dolne", 6000),
        ("master's degree", "Łęki", "Górne", 6000),
        ("tied", "Remisów", "Górne", 1),
        ("unscored", "Pustki", "Puste", 2**40),
        ("unused", "Nigdzie", "Puste", 3),
    ]
    return [
        dict(
            zip(
                (
                    "parental_level_of_education",
                    "city",
                    "voivodeship",
                    "avg_salary_pln",
                ),
                row,
            )
        )
        for row in demographics
    ]


def make_file_records(texts):
    return [
        {
            "file_id": file_id,
            "school_id": file_id % 3 or None,
            "file_name": "wyniki końcowe.txt",
            "uploaded_at": datetime(2024, 1, 1 + file_id % 2),
            "file_text": text,
        }
        for file_id, text in enumerate(texts)
    ]


def make_csv_texts():
    numbers = [
        "+81",
        "-0",
        "007",
        " 64",
        "64 ",
        "72.5",
        "72.",
        ".5",
        "1e2",
        "absent",
        "+",
        "٣",
    ]
    numbers += ['"61,5"', '"55"', '""', ""]
    numbers += [
        "2147483647",
        "2147483648",
        "-2147483648",
        "9223372036854775807",
        "9223372036854775808",
        "0" * 30 + "1",
    ]
    valid_line = "1,female,packed,high school,none,50,60,70"
    lines = [f"{cell},male,,some college,none,{cell},1,{cell}" for cell in numbers]
    lines += [
        "#2,f",
        "\t",
        ",",
        f"{valid_line},surplus",
        '3," a, b ","say ""hi""",null,NaN',
        "4,back\\,slash\\",
        valid_line,
        valid_line,
    ]
    lines += [HEADER, f'5,"{"long, " * 9000}",x,high school,y,1,2,3,z']
    return [
        None,
        "",
        " \n\r\n  ",
        HEADER,
        HEADER,
        "\n".join([HEADER, *lines]),
        "\r\n".join(["", "  ", HEADER.upper(), "", *lines, " ", ""]),
        ",".join(f'"{name}"' for name in HEADER.replace(" ", "_").split(","))
        + f"\n{valid_line}\n",
        *[f"{HEADER}\n{valid_line}"] * 4,
        f"{HEADER},\n{valid_line},",
        f" {HEADER}\n{valid_line}",
        f"\t\n{HEADER}\n{valid_line}",
        f"{HEADER},Math_Score\n{valid_line},x",
        "writing score,STUDENT ID,other\n9,8,7\n6\nx,y,z,w",
        '\tŻółw (a)\t,żÓŁW_{A},"a,b",a;b,,, x=y\n1,2,3,4,5,6,7',
        "\n".join(
            [HEADER, *(f"{i},m,l,high school,none,{i % 101},1,1" for i in range(4_100))]
        ),
        *(f"only\n{cell}\n1" for cell in numbers),
    ]


def make_json_texts():
    values = [
        "67",
        '"67"',
        "72.0",
        "72.5",
        "1e2",
        "-0",
        "true",
        "null",
        "[55,61]",
        '{"a":1,"a":2}',
        '""',
        '"s"',
    ]
    values += ["2147483648", "9223372036854775807", "9223372036854775808", "1" * 45]
    lines = [
        f'{{"student id": {value}, "math score": {value}, "lunch": "x"}}'
        for value in values
    ]
    lines += [
        f'{{"gender": {value}}}'
        for value in ["17", "false", "[1,2]", '{"b":1,"a":"x"}', '""', r'"ż \"q\" \\"']
    ]
    lines += [
        "{}",
        ' \t{"gender": "padded"}  ',
        '{"math score": 1, "math score": "two", "gender": "a", "gender": null, "lunch": 1, "lunch": "b"}',
        r'{"math score": 5, "Math Score": 6, "math_score": 7, "": 8, "a.b": 9, "room": {"math score": 10}}',
        '{"end of text": "!", "reading score": 3}',
    ]
    lines += ["17", "null", "[]", '[{"gender": "f"}]', '"text"', "export resumed", "\t"]
    lines += ['{"gender": "cut', '{"lunch": "x"']
    lines += [
        '{"lunch": "x"} junk',
        '{"lunch": "x"}{"lunch": "y"}',
        '{"lunch": "x"},{"lunch": "y"}',
        '{"lunch": "x"}]',
    ]
    lines += [
        "{'lunch': 'x'}",
        '{"math score": 01}',
        '{"math score": [1,,2]}',
        r'{"note": "\q"}',
        '{"note": "a\tb"}',
    ]
    return [
        None,
        "",
        " \n",
        "\n".join(lines),
        "\r\n".join([*lines, "", *lines[:5], ""]),
    ]


def watchlist():
    entries = [
        ("ZORVA", "funds"),
        ("ZORVA", "funds"),
        ("A", "funds"),
        ("A", "mining"),
        ("B", "mining"),
        ("C", None),
    ]
    entries += [
        ("a", "mining"),
        ("A ", ""),
        ("FLAT", ""),
        ("DOWN", None),
        ("VOID", None),
        ("UNKNOWN", "mining"),
    ]
    return [{"ticker": ticker, "market_group": group} for ticker, group in entries]


def market_responses():
    def make_bar(day, **values):
        return {"Date": day and f"{day}T00:00:00+09:00", **values}

    days = [
        "2023-12-31",
        "2024-01-01",
        "2024-02-29",
        "2024-02-30",
        "2024-1-5",
        "2024-06-16",
        "2024-06-17",
        "",
        None,
    ]
    mistyped_bars = [
        make_bar("2024-03-01", Open="1.5", High="NaN", Low=[1], Close=2, Volume=7.0),
        make_bar("2024-03-02", Open={"Close": 1}, High=True, Volume=2**63),
        make_bar("2024-03-03", Open="", Volume=2**63 - 1),
        make_bar("2024-03-04", **{"Adj Close": 1e-7, "close": 3}),
        {"Date": 20240305, "Close": 1},
    ]
    mixed_elements = [1, None, "text", json.dumps(make_bar("2024-04-02", Close=9))]
    mixed_elements += [[make_bar("2024-04-03", Close=9)], make_bar("2024-04-01", Low=4)]
    same_day_bars = [
        make_bar("2024-01-01", Close=5, Open=5),
        make_bar("2024-01-01", Close=6),
        make_bar("2024-01-01", Close=None),
    ]
    valid_json = json.dumps([make_bar("2024-05-01", Close=1)])
    responses = [
        ("A", 200, json.dumps(bars))
        for bars in (
            [make_bar(day, Close=1.25) for day in days],
            mistyped_bars,
            same_day_bars,
        )
    ]
    responses += [
        ("B", 200, json.dumps(mixed_elements + mistyped_bars)),
        ("B", 200, f" \n{valid_json} "),
        ("UNLISTED", 200, valid_json),
    ]
    responses += [
        ("VOID", 200, "[]"),
        ("VOID", 429, valid_json),
        ("DOWN", None, valid_json),
        ("DOWN", 500, ""),
        ("C", 200, "[[],{}]"),
    ]
    malformed_payloads = [
        None,
        "",
        "null",
        valid_json[:-1],
        valid_json[1:-1],
        valid_json + "]",
        valid_json + valid_json,
        f"{valid_json},{valid_json}",
    ]
    malformed_payloads += [valid_json.replace('"', "'"), '"[]"']
    responses += [("DOWN", 200, payload) for payload in malformed_payloads]
    return [
        {
            "response_id": response_id,
            "ticker": ticker,
            "fetched_at": datetime(2024, 3, 31, 2)
            + timedelta(minutes=response_id // 3 * 30),
            "http_status": status,
            "payload": payload,
        }
        for response_id, (ticker, status, payload) in enumerate(responses)
    ]


def market_wide(rng):
    downloads = [
        {
            "download_id": i // 20,
            "fetched_at": datetime(2024, 4, 1),
            "bar_time": datetime(2024, 3, 31, rng.choice([0, 2, 23])),
            "zorva_open": rng.choice([None, NAN, 1.5, INFINITY]),
            "zorva_close": rng.choice([None, NAN, -2.0]),
            "dravu_low": NAN,
            "dravu_volume": rng.choice([None, 0, 2**40]),
        }
        for i in range(60)
    ]
    return downloads + downloads[:5]


def market_bars(rng):
    def random_price():
        return rng.choice(
            [
                None,
                NAN,
                INFINITY,
                -INFINITY,
                0.0,
                -1.0,
                *(rng.randint(8, 12) for _ in range(40)),
            ]
        )

    def make_bar_version(ticker, day, **values):
        fetch_delay = timedelta(days=rng.choice([0, 1, 1, 1, 40]))
        return {
            "ticker": ticker,
            "trade_date": day.date(),
            "fetched_at": day + fetch_delay,
            **values,
        }

    days = [datetime(2023, 12, 20) + timedelta(days=2 * step) for step in range(95)]
    versions = [
        make_bar_version(
            ticker,
            day,
            **{
                f"{name}_price": random_price()
                for name in ("open", "high", "low", "close")
            },
            volume=rng.choice([None, -1, 0, 2**40, *rng.sample(range(1, 999), 9)]),
        )
        for ticker in ["ZORVA", "a", "Ż", "", *"ABCDEFGHIJKLMNOPQRSTUV"]
        for day in days
        for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 2, 3]))
    ]
    versions += [make_bar_version("A", day, open_price=NAN) for day in days[::7]]
    versions += [
        make_bar_version("FLAT", day, close_price=0.1, volume=5) for day in days
    ]
    versions += [
        make_bar_version("ALONE", datetime(2022, 1, 3), close_price=1.0),
        make_bar_version("VOID", days[9], volume=1),
    ]
    versions = [
        bar | {"bar_id": bar_id}
        for bar_id, bar in enumerate(rng.sample(versions, len(versions)), start=-9)
    ]
    return versions + rng.choices(versions, k=200)
