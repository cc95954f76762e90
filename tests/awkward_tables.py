"""Small raw tables dense with edge cases: nulls, duplicates, ties and malformed input.

All names and values are synthetic, and the corrupt text is intentional.
"""

import datetime
import json
from pathlib import Path
from random import Random

from isotherm.schemas import ENERGY_FAMILIES
from tests.support import write_tables

INT_MAX = 2**31 - 1
COUNTRIES = [
    "Varnessa",
    "Varnessa",
    "Côte Dorée",
    "Ostmark",
    "ostmark ",
    "The Varnessa",
    "Ul",
    "",
]
REGIONS = [
    "Europe",
    "Middle East",
    "Asia",
    "Australia/South Pacific",
    "Regional",
    " Region",
    "",
]
YEARS = range(2012, 2023)

ODD_DATE_PARTS = [
    "",
    "0",
    "00",
    " 0",
    "+2",
    " 07 ",
    "30",
    "13",
    "20xx",
    "201",
    "99999999999",
    "٣",
]
ODD_TEMPERATURES = [
    *[
        "-99",
        "-0.0",
        "6.12e1",
        "n/a",
        "",
        " 40.5\r",
        "+.5",
        "5.",
        "1f",
        "0x1p3",
        "Infinity",
    ],
    *["nan", "410", "55,remark,with,commas", '"12"'],
]
ODD_JSON_VALUES = [
    *[
        '"N/A"',
        "null",
        "true",
        "false",
        "0",
        "0.0",
        "-0.0",
        "0e3",
        '"0"',
        '""',
        "[]",
        "{}",
        "[1]",
    ],
    *[
        '" 12.5 "',
        '"1e3"',
        '"1f"',
        '"NaN"',
        '"12"',
        '"\\t7\\n"',
        "12.7",
        "-12.7",
        "2.02e3",
    ],
    *[
        "3000000000",
        '"3000000000"',
        '{"a":1}',
        "2147483647.5",
        '"+5"',
        '"5."',
        '"1_000"',
    ],
]
ODD_DOCUMENTS = [
    *[
        None,
        "",
        "{}",
        " { } ",
        "[]",
        "null",
        "7",
        '"text"',
        '{"year":',
        '{"year":2020} trailing',
    ],
    '{"year":2019,"year":2020,"country":"Ul","fossil":3,"fossil":{"coal_ton":1,"coal_ton":2}}',
    '{"Year":2019,"COUNTRY":"Ul","\\u0072egion":"\\u00e9","renewable":{"Hydro_twh":1}}',
    '{"country":5,"region":true,"year":2020}',
    '{"country":["a",1],"region":{"k":null},"year":2020}',
    '{"country":12.5,"region":null,"year":2020}',
]
ODD_RECORDS = [
    "Index;Policy_raw;Year;IPCC_Region;Policy_Type;sector;bm25_score_first;Short_name",
    "",
    "1;too;few",
    '2;"never closed;2015;Europe;Target;Energy;1;Ul',
    '3;"closed" early;2015;Europe;Target;Energy;1;Ul',
    '4;a "bare" quote\\;2015;Europe;Target;Energy;1;Ul;extra;fields',
    "9223372036854775808;too big;2015;Europe;Target;Energy;1;Ul",
    "9223372036854775807;just fits;-2147483648;Europe;Target;Energy;1;Ul",
    "5;too late;2147483648;Europe;Target;Energy;1;Ul",
    '6;"' + 'long; ""text""\n' * 3000 + '";2015;Europe;;;;',
]


class _FuzzRandom(Random):
    def mostly(self, default, edge_cases: list, edge_case_rate: float = 0.15):
        return self.choice(edge_cases) if self.random() < edge_case_rate else default

    def year(self) -> int:
        return self.mostly(self.choice(YEARS), [-7, 1850, INT_MAX, -INT_MAX - 1], 0.04)


def _generate_temperature_lines(rng: _FuzzRandom) -> list[tuple]:
    lines = [
        "Region,Country,State,City,Month,Day,Year,AvgTemperature",
        "",
        "a,b,c,d,1,1,2020",
    ]
    lines += [
        "Europe,Ostmark,,Ost,1,1,2016,NaN",
        'Europe,"Ul,\\,x,2,29,1900,50',
        ",,,,1,1,2020,1",
    ]
    for country in COUNTRIES:
        default_region = rng.choice(REGIONS[:3])
        for year in rng.sample(YEARS, 8):
            location = f"{rng.mostly(default_region, REGIONS, 0.3)},{country},{rng.choice(['', 'North'])},Ost"
            base_temperature = rng.randint(30, 70)
            for day_offset in range(14):
                day = datetime.date(year, 12, 24) + datetime.timedelta(
                    rng.mostly(day_offset, [0, 60])
                )
                parts = (day.month, day.day, day.year)
                date = ",".join(
                    rng.mostly(str(part), ODD_DATE_PARTS, 0.03) for part in parts
                )
                temperature = rng.mostly(
                    base_temperature + rng.randint(0, 6) / 2, ODD_TEMPERATURES
                )
                lines.append(f"{location},{date},{temperature}")
    return [(3 * i, f"daily_{i % 3}.csv", line) for i, line in enumerate(lines)]


def _json_object(fields: dict[str, str]) -> str:
    return "{" + ",".join(f'"{key}":{value}' for key, value in fields.items()) + "}"


def _generate_document(rng: _FuzzRandom) -> str | None:
    def generate_metrics(*keys: str) -> dict[str, str]:
        present_keys = [key for key in keys if rng.random() < 0.9]
        return {
            key: rng.mostly(rng.randint(380, 440) / 4, ODD_JSON_VALUES, 0.3)
            for key in present_keys
        }

    fields = {
        "country": json.dumps(rng.choice(COUNTRIES)),
        "region": json.dumps(
            rng.choice(["Europe", "Europe/Asia", "Asia", "N/A", None])
        ),
        "year": rng.mostly(rng.choice(YEARS), ODD_JSON_VALUES),
        **generate_metrics(
            "population", "nuclear_twh", "gas_emissions_ton", "gas_emmissions_ton"
        ),
    }
    for family, sources in ENERGY_FAMILIES.items():
        fields[family] = rng.mostly(
            _json_object(generate_metrics(*sources)), ["null", "[]", '"{}"'], 0.06
        )
    return rng.mostly(_json_object(fields), ODD_DOCUMENTS, 0.1)


def _generate_snapshot(rng: _FuzzRandom) -> list[tuple]:
    documents = [*ODD_DOCUMENTS, *(_generate_document(rng) for _ in range(250))]
    rows = [
        (f"d{i}", "1-a", rng.choice([50, 60, None]), doc)
        for i, doc in enumerate(documents)
    ]
    return [*rows, ("_design/by-year", "1-a", 50, '{"views":{"by-year":{}}}')]


def _generate_changes(rng: _FuzzRandom) -> list[tuple]:
    changes = []
    for seq in range(0, 900, 3):
        doc_id = rng.mostly(
            f"d{rng.randint(200, 290)}", ["d7", "d7", "d7", "_design/new"], 0.4
        )
        deleted = rng.mostly(None, [True, True, False], 0.2)
        doc = (
            rng.choice(['{"_deleted":true}', None])
            if deleted
            else _generate_document(rng)
        )
        changes += [(seq, doc_id, f"{seq % 7}-b", deleted, doc)] * rng.mostly(1, [2, 3])
    rng.shuffle(changes)
    return changes


def _generate_energy_rows(rng: _FuzzRandom) -> list[tuple]:
    rows = [(None,) * 12] * 3
    for _ in range(260):
        region = rng.choice(["Europe", "Europe/Asia", "Asia", "Other", "N/A", None])
        edge_cases = [None, None, 0.0, -1.0]
        metrics = [rng.mostly(rng.randint(1, 12) * 2.5, edge_cases) for _ in range(8)]
        population = rng.mostly(rng.randint(1, 3), [None, 0, -5])
        country = rng.mostly(rng.choice(COUNTRIES), [None], 0.05)
        row = (
            country,
            region,
            *metrics,
            population,
            rng.mostly(rng.year(), [None], 0.05),
        )
        rows += [row] * rng.mostly(1, [2, 3])
    return rows


def _generate_policy(rng: _FuzzRandom) -> tuple:
    return (
        rng.choice(["Europe", "Eurasia", "Middle East", "Atlantis", "europe"]),
        rng.choice(YEARS[3:]),
        rng.randint(1, 5),
        rng.mostly(rng.randint(1, 4) / 2, [None]),
        rng.choice(
            [
                "Storm, FLOOD1, storm.",
                'Bans "oil";\r\nflood',
                " éstorm floods ",
                "",
                None,
            ]
        ),
        rng.choice(["Target", "Subsidy", "target", "", None]),
        rng.choice(["Energy", "Energy; Transport", "", None]),
        rng.choice([*COUNTRIES[:-2], "", None]),
    )


def _generate_policies(rng: _FuzzRandom) -> list[tuple]:
    policies_by_key = {
        policy[:3]: policy for policy in (_generate_policy(rng) for _ in range(120))
    }
    edge_case = (
        "Europe",
        INT_MAX,
        1,
        float("nan"),
        "Someday.",
        "Research",
        "Energy",
        "Ostmark",
    )
    return [*policies_by_key.values(), edge_case]


def _generate_policy_records(rng: _FuzzRandom) -> list[tuple]:
    records = list(ODD_RECORDS)
    for _ in range(150):
        region, year, index, score, text, policy_type, sector, country = (
            _generate_policy(rng)
        )
        fields = [
            rng.mostly(index, ["", " 1", "+1", "01", "1.0", '"2"']),
            '"' + (text or "").replace('"', '""') + '"',
            rng.mostly(year, ["", "2015 ", "20xx", "+2015"]),
            rng.mostly(region, ["", '""', " "]),
            policy_type or "",
            f'"{sector or ""}"',
            rng.mostly(score, ["1,25", " 2,5e1 ", "1.234,5", "NaN", "1f", ""], 0.4),
            country or "",
        ]
        records.append(";".join(map(str, fields)))
    indexed_records = list(enumerate(records))
    rng.shuffle(indexed_records)
    return indexed_records


def _disasters(rng: _FuzzRandom) -> list[tuple]:
    return [
        (
            disaster_id,
            rng.mostly(rng.year(), [None], 0.05),
            *(
                rng.mostly(rng.randrange(num_ids), [None, 98, 99], 0.08)
                for num_ids in (7, 7, 5, 4, 2)
            ),
            rng.choice([None, None, "", "Ada", "Ada", "ada ", "Bruno"]),
        )
        for disaster_id in range(700)
    ]


def _generate_impacts(rng: _FuzzRandom) -> list[tuple]:
    invalid_values = [None, -1.0, float("nan"), float("inf")]
    return [
        (
            disaster_id,
            *(rng.choice([None, -1, 0, 5, 5, 900]) for _ in range(2)),
            rng.choice([0.0, 0.9, 1000.0, 1000.5, 3e12, *invalid_values]),
        )
        for disaster_id in rng.sample(range(750), 600)
    ]


def write_edge_case_tables(folder: Path, seed: int = 1) -> str:
    rng = _FuzzRandom(seed)
    regions = [
        "Western Europe",
        "Eastern Asia",
        "Southern Asia",
        "Europe",
        "Europe",
        "Asia",
        None,
    ]
    return write_tables(
        folder,
        temperature_lines=_generate_temperature_lines(rng),
        energy_docs=_generate_snapshot(rng),
        energy_changes=_generate_changes(rng),
        energy_consumptions=_generate_energy_rows(rng),
        policy_csv=_generate_policy_records(rng),
        climate_policies=_generate_policies(rng),
        disaster=_disasters(rng),
        disaster_impact=_generate_impacts(rng),
        country=enumerate([*COUNTRIES[:4], "Ul", "", None, "Never Struck"]),
        disasterregion=enumerate(regions),
        disastersubgroup=enumerate(
            ["Biological", "Geophysical", "Geophysical", "Cosmic", None]
        ),
        disastertype=enumerate(["Flood", "Storm", "Storm", None]),
        disastersubtype=enumerate(["Flash flood", None, "Unused"]),
    )
