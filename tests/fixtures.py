"""Small literal input tables with the awkward cases, written as a Parquet folder.

All names, students and numbers are made up for the tests.
"""

from __future__ import annotations

import json
import os

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from tensio.sources.tables import SCHEMAS

_ARROW = {"StringType()": pa.string(), "IntegerType()": pa.int32(), "LongType()": pa.int64(),
          "DoubleType()": pa.float64()}


def _write(root: str, name: str, rows: list[tuple]) -> None:
    cols = SCHEMAS[name]
    arrays = {c: pa.array([r[i] for r in rows], type=_ARROW[repr(t)])
              for i, (c, t) in enumerate(cols)}
    pq.write_table(pa.table(arrays), os.path.join(root, f"{name}.parquet"))


def facts_rows() -> list[tuple]:
    rows = []
    fid = [0]

    def add(year, sector, residence, student, label, tier, units, total, compl, ren, lat, lon):
        fid[0] += 1
        rows.append((fid[0], year, sector, residence, student, label, tier, units,
                     0.0, 0.0, 0.0, 0.0, total, compl, None if ren is None else ren + 1.0, ren,
                     50.0, lat, lon))

    # Alpha 2022: 23 students over 40 places (23/40 = 0.575 rounds half-up to 0.58)
    for i in range(23):
        tier = ["1", "2", "0 Bis", "", "Hors Barème", None, "7"][i % 7]
        label = f"Tour {1 + i % 4}"
        add(2022, "Alpha", "Cité Un", f"A{i:03d}", label, tier, 100.0, 40.0, 5.0, 3.0, 50.1, 3.1)
    # eligible students stop at round 3 while others reach round 4 (last-round rules differ)
    add(2022, "Alpha", "Cité Un", "A001", "Tour 4", "Hors Barème", 100.0, 40.0, 5.0, 3.0, 50.1, 3.1)
    # an exact repeated row
    add(2022, "Alpha", "Cité Un", "A000", "Tour 1", "1", 100.0, 40.0, 5.0, 3.0, 50.1, 3.1)
    # Beta 2022: two residences with equal complementary places; 10 students over 10 places
    for i in range(10):
        res = "Résidence Trois" if i < 6 else "Résidence Quatre"
        total = 6.0 if i < 6 else 4.0
        add(2022, "Beta", res, f"B{i:03d}", "Tour 2", "3", 50.0, total, 5.0, None, 50.2, None)
    # a student in two sectors, and a student whose only tier is '0 Bis'
    add(2022, "Beta", "Résidence Trois", "A005", "Tour 3", "5", 50.0, 6.0, 5.0, None, 50.2, None)
    add(2022, "Alpha", "Cité Un", "Z999", "Tour 2", "0 Bis", 100.0, 40.0, 5.0, 3.0, 50.1, 3.1)
    # Gamma 2022: zero places; the same residence also listed under Beta
    for i in range(3):
        add(2022, "Gamma", "Résidence Trois", f"G{i}", "Phase complémentaire", "4", 50.0, 0.0,
            0.0, 1.0, None, None)
    # Delta 2022: places unknown, complementary places partly unknown
    for i in range(4):
        add(2022, "Delta", f"Résidence D{i % 2}", f"D{i}", "Tour 1", "6", None, None,
            None if i == 0 else 2.0, None, 50.4, 3.4)
    # 2023: pressure exactly 10 (Alpha) and 8 (Beta), 5 (Gamma)
    for i in range(50):
        add(2023, "Alpha", "Cité Un", f"A{i:03d}", "Tour 1", "2", 90.0, 5.0, 1.0, 2.0, 50.1, 3.1)
    for i in range(40):
        add(2023, "Beta", "Résidence Trois", f"C{i:03d}", "Tour 4", "1", 60.0, 5.0, 0.0, 0.0,
            50.2, 3.2)
    for i in range(25):
        add(2023, "Gamma", "Résidence Cinq", f"E{i:03d}", "Tour 2", "", 10.0, 5.0, 1.0, 1.0,
            50.3, 3.3)
    # a residence with two stock values in one year
    add(2023, "Gamma", "Résidence Cinq", "E000", "Tour 2", "", 12.0, 5.0, 1.0, 1.0, 50.3, 3.3)
    # null sector, null year, 'Hors secteur', capacity-only rows without student
    add(2022, None, "Résidence Six", "N1", "Tour 4", "2", 5.0, 3.0, 1.0, None, None, None)
    add(None, "Alpha", "Cité Un", "Y1", "Tour 2", "2", 100.0, 40.0, 5.0, 3.0, 50.1, 3.1)
    add(None, None, "Cité Un", "Y2", None, None, None, None, None, None, None, None)
    add(2023, "Hors secteur", "Résidence Sept", "H1", "Tour 1", "1", 7.0, 2.0, 0.0, 0.0, None, None)
    add(2023, "Beta", "Résidence Huit", None, None, None, 30.0, None, None, None, 50.2, 3.2)
    add(2024, "Beta", "Résidence Huit", None, None, None, 30.0, 12.0, 2.0, None, 50.2, 3.2)
    # a later year with fewer students (year-over-year change)
    for i in range(12):
        add(2024, "Alpha", "Cité Un", f"A{i:03d}", "Tour 3", "4", 100.0, 0.0, 0.0, 1.0, 50.1, 3.1)
    return rows


REQUESTS = [
    # row_no, residence, year, sector, round_label, student, tier
    (0, None, 2022, "Old North", "Sous-Phase 1", "R000", "1"),          # before any name
    (1, "Résidence Alpha", 2022, "Old North", "Sous-Phase 1", "R001", "1"),
    (2, None, 2022, "Old North", "Sous-Phase 2", "R002", "0 Bis"),
    (3, None, 2022, None, "Sous-Phase 3", "R003", ""),
    (4, "Résidence Alpha", 2022, "Old North", "Sous-Phase 4", "R001", "Hors Barème"),
    (5, None, None, "Old North", "Tour Unique 2021", "R004", "2"),
    (6, "Cité Beta", 2021, "Hors secteur", "Tour Unique 2021", "R005", None),
    (7, None, 2021, "Legacy", "2024 sous-phase 1", None, "3"),
    (8, None, 2021, "Legacy", "2024 sous-phase 2", "R006", "3"),
    (9, "Cité Closed", 2023, "Central", "2024 sous-phase 3", "R007", "4"),   # closed year
    (10, None, 2024, "Central", "2024 sous-phase 4", "R008", "5"),         # not closed
    (11, "Résidence Gamma", 2024, None, "Phase complémentaire", "R009", "6"),
    (12, None, 2024, "Central", "Attribution manuelle", "R010", "7"),
    (13, None, 2024, "Central", None, "R011", "7"),
    (14, None, 2024, "Central", "Tour 3", "R012", "1"),
    (15, "Résidence Alpha", 2023, "Central", "Tour 4", "R013", "2"),
    (16, "Résidence Alpha", 2025, "Central", "Tour 1", "R014", "2"),
    (20, None, 2025, "Unknown place", "Tour 2", "R015", "2"),
]

CAPACITY = [
    # row_no, sheet_year, residence, tour_21_22, res1..4, phase_c, waiting_list
    (0, 2021, "Beta", 12.0, None, None, None, None, 3.0, 1.0),
    (1, 2021, None, 3.0, None, None, None, None, None, None),
    (2, 2021, "Alpha", None, None, None, None, None, None, 2.0),
    (3, 2021, "TOTAL", 99.0, None, None, None, None, 9.0, None),
    (10, 2022, "Alpha", None, 5.0, 4.0, 3.0, 2.0, 1.0, 0.0),
    (11, 2022, "ALPHA", None, 1.0, None, None, 1.0, 0.5, None),     # second alias, fan-out
    (12, 2022, None, None, 2.0, 2.0, None, None, None, None),
    (13, 2022, "Unlisted Name", None, 7.0, 7.0, 7.0, 7.0, 7.0, 7.0),
    (14, 2022, "TOTAL", None, 70.0, 70.0, 70.0, 70.0, 70.0, None),
    (20, 2023, "Closed", None, 1.0, 1.0, 1.0, 1.0, 1.0, None),      # closed residence-year
    (21, 2023, "Alpha", None, None, None, None, 9.0, None, None),
    (30, 2024, "Gamma", None, 2.0, 2.0, 2.0, 2.0, 2.0, None),
    (31, 2024, "Alpha", None, 3.0, 3.0, 3.0, 3.0, 3.0, None),
]

STOCK = [
    # row_no, residence, year, housing, studio, shared, adapted
    (0, "Alpha", 2022, 100.0, 80.0, 20.0, None),
    (1, "ALPHA", 2022, 10.0, 5.0, 5.0, 1.0),
    (2, "Alpha", 2022, 5.0, None, None, None),        # same key split over two rows
    (3, "Beta", 2021, 40.0, 30.0, 10.0, 2.0),
    (4, "Delta", 2022, 20.0, 20.0, 0.0, None),        # no request rows
    (5, "Epsilon\nNord  ", 2023, 15.0, 15.0, 0.0, None),
    (6, "TOTAL", 2022, 999.0, None, None, None),
    (7, None, 2022, 1.0, None, None, None),
    (8, "Gamma", 2024, None, 3.0, None, None),        # null units: dropped
    (9, "Gamma", None, 8.0, 8.0, None, None),
    (10, "Alpha", 2025, 7.0, None, None, None),
]

RENEWALS = [
    # row_no, student, residence, year, status
    (0, "R001", "Résidence Alpha", "2022", "Confirmée"),
    (1, "R002", "Résidence Alpha", "2022.0", "En attente"),
    (2, "R003", "Résidence Alpha", " 2022", "confirmée "),
    (3, "R004", "Résidence Alpha", "non renseigné", "Confirmée"),
    (4, "R005", "Cité Beta", "2021", None),
    (5, "R006", "Cité Beta", None, "Confirmée"),
    (6, "R007", "TOTAL", "2021", "Confirmée"),
    (7, "R008", None, "2021", "Confirmée"),
    (8, "R009", "Résidence Gamma", "2024", "Refusée"),
    (9, "R010", "Résidence Nowhere", "2024", "Confirmée"),
]

ALIASES = [
    ("Alpha", "Alpha", "Residence"), ("ALPHA", "Alpha", "Residence"),
    ("Beta", "Beta", "Cite"), ("Gamma", "Gamma", "Residence"), ("Closed", "Closed", "Cite"),
    ("Delta", "Delta", "Residence"),
]

CLOSURES = [("Cité Closed", 2023), ("Résidence Alpha", 2019)]

SECTORS = [("Central", "Basin Côte", 50.6, 3.0), ("North", "Basin Côte", 50.7, 3.1),
           ("Hors secteur", "Île Bassin", 50.0, 2.0), ("Alpha", "Basin Côte", 50.1, 3.1),
           ("Beta", "Île Bassin", 50.2, 3.2), ("Empty", "Basin Vide", 49.0, 1.0)]

RULES = [(1, "Résidence Alpha", None, "North"), (2, "Cité Beta", None, "Central"),
         (2, "Résidence Alpha", None, "Central"), (3, None, "Old North", "North"),
         (3, None, "Legacy", "Central")]


def boundary_rows() -> list[tuple]:
    a = {"type": "FeatureCollection", "features": [
        {"type": "Feature", "properties": {"code": "A1", "nom": "Commune A1"},
         "geometry": {"type": "Polygon", "coordinates": [[[1.5, 50.25], [1.75, 50.5], [1.5, 50.25]]]}},
        {"type": "Feature", "properties": {"code": "A2", "nom": None},
         "geometry": {"type": "MultiPolygon",
                      "coordinates": [[[[2.0, 50.0], [2.125, 50.0], [2.0, 50.0]]]]}},
    ]}
    b = {"type": "FeatureCollection", "features": [
        {"type": "Feature", "properties": {"code": "B1"},
         "geometry": {"type": "Polygon", "coordinates": [[[3.0, 51.0], [3.5, 51.0], [3.0, 51.0]]]}},
    ]}
    return [("a.geojson", json.dumps(a)), ("b.geojson", json.dumps(b))]


def write_fixture(root: str) -> str:
    os.makedirs(root, exist_ok=True)
    _write(root, "allocation_facts", facts_rows())
    _write(root, "request_rows", REQUESTS)
    _write(root, "capacity_rows", CAPACITY)
    _write(root, "stock_rows", STOCK)
    _write(root, "renewal_rows", RENEWALS)
    _write(root, "site_aliases", ALIASES)
    _write(root, "site_closures", CLOSURES)
    _write(root, "sector_ref", SECTORS)
    _write(root, "sector_rules", RULES)
    _write(root, "boundary_files", boundary_rows())
    return root


def as_pandas(rows, name) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=[c for c, _ in SCHEMAS[name]])
