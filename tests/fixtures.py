"""A hand-checkable set of bronze rows covering shift boundaries, validity bounds, nulls,
an unknown plant, an unknown manufacturer, a zero rated power, a town name shared by two
states and a plant without readings."""

from __future__ import annotations

from gridlake import schemas
from gridlake.sources.bronze import Bronze

R = "2025-06-01 {h:02d}:00:00"
ARRIVAL = "2025-06-02 03:00:00"
FILE = "landing/dt=2025-06-02/leituras.csv"

# (id_leitura, id_unidade, id_usina, hour, geracao_mwh, consumo_combustivel, disponibilidade)
READINGS = [
    (1, 1, 1, 5, 80.0, 16.0, 1.0),
    (2, 1, 1, 6, 90.0, 18.0, 0.9),
    (3, 1, 1, 11, 70.0, 14.0, 0.8),
    (4, 2, 2, 12, 240.0, 96.0, 0.95),
    (5, 3, 3, 17, 15.0, 0.0, 1.0),
    (6, 3, 3, 23, 0.0, 0.0, 0.0),
    (7, 9, 9, 18, 5.0, 1.0, 0.85),
    (8, 1, 1, 7, -1.0, 0.0, 0.9),
    (9, 2, 2, 13, 50.0, 20.0, 1.01),
    (10, 2, 2, 14, None, 0.0, 0.9),
]


def bronze(spark) -> Bronze:
    import datetime

    arrival = datetime.datetime(2025, 6, 2, 3, 0, 0)
    fact = spark.createDataFrame(
        [(i, u, p, R.format(h=h), g, f, d, 40.0, FILE, arrival) for i, u, p, h, g, f, d in READINGS],
        schemas.FACT_SCHEMA,
    )
    plants = spark.createDataFrame(
        [
            (1, "Alfa", "Termelétrica", "Gás Natural", 100.0, "Lagoa", "MA", 2013),
            (2, "Beta", "Termelétrica", "Carvão Mineral", 300.0, "Lagoa", "CE", 2020),
            (3, "Gama", "Solar", "Fotovoltaica", 50.0, "Serra", "BA", 2024),
            (4, "Delta", "Solar", "Fotovoltaica", 20.0, "Vale", "RN", 2025),
        ],
        schemas.PLANTS_SCHEMA,
    )
    units = spark.createDataFrame(
        [
            (1, "UG-01-01", 1, "Turbina a Gás", "A", 100.0, 2013),
            (2, "UG-02-01", 2, "Turbina a Vapor", "Z", 300.0, 2020),
            (3, "UG-03-01", 3, "Inversor Solar", "B", 0.0, 2024),
        ],
        schemas.UNITS_SCHEMA,
    )
    towns = spark.createDataFrame(
        [
            ("Lagoa", "MA", "Nordeste", "Norte", 1000),
            ("Lagoa", "CE", "Nordeste", "Nordeste", 2000),
            ("Serra", "BA", "Nordeste", "Nordeste", 3000),
        ],
        schemas.TOWNS_SCHEMA,
    )
    makers = spark.createDataFrame(
        [("A", "Brasil", 40.0, 0.96, 1950), ("B", "China", 98.0, 0.99, 1990)], schemas.MANUFACTURERS_SCHEMA
    )
    return Bronze(fact, plants, units, towns, makers)
