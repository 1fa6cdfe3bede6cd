"""Synthetic units and readings: same seed, same rows under any partitioning; values in
their documented ranges; ids consecutive."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from gridlake.operators.synthetic import generate_readings, generate_units
from gridlake.sources.bronze import load_bronze
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def src(spark):
    return load_bronze(spark, data_dir("sf0.01"))


def test_units_are_deterministic_and_in_range(src):
    a = generate_units(src.plants, src.manufacturers, 7)
    b = generate_units(src.plants.repartition(5), src.manufacturers, 7)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    units = a.collect()
    assert sorted(u.id_unidade for u in units) == list(range(1, len(units) + 1))
    per_plant = {}
    for u in units:
        per_plant.setdefault(u.id_usina, set()).add(u.fabricante)
        assert u.codigo_unidade.startswith("UG-")
    assert all(len(v) == 1 for v in per_plant.values())
    kinds = {r.id_usina: r.combustivel for r in src.plants.collect()}
    counts = {p: sum(1 for u in units if u.id_usina == p) for p in per_plant}
    for p, n in counts.items():
        low, high = {"Fotovoltaica": (6, 10), "Carvão Mineral": (1, 2)}.get(kinds[p], (3, 8))
        assert low <= n <= high


def test_readings_are_deterministic_and_hour_major(src):
    hours = 24
    a = generate_readings(src.units, src.plants, hours=hours, seed=3)
    b = generate_readings(src.units.repartition(4), src.plants, hours=hours, seed=3)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    n_units = src.units.count()
    ids = [r.id_leitura for r in a.select("id_leitura").collect()]
    assert sorted(ids) == list(range(1, n_units * hours + 1))
    stats = a.agg(
        F.min("disponibilidade"), F.max("disponibilidade"), F.min("geracao_mwh"), F.min("temperatura_c"),
        F.max("temperatura_c"),
    ).first()
    assert 0.9 <= stats[0] and stats[1] <= 1.0 and stats[2] >= 0 and 25 <= stats[3] and stats[4] <= 95
    solar = src.plants.filter(F.col("fonte") == "Solar").select("id_usina")
    night = a.join(solar, "id_usina", "left_semi").filter(F.substring("data_hora", 12, 2).cast("int") < 6)
    assert night.filter(F.col("geracao_mwh") != 0).count() == 0
