"""Declared layouts of the clean tables: column order, types, keys and references."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

S, I, D = StringType(), IntegerType(), DoubleType()


def _struct(cols: list[tuple[str, object]]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in cols])


_HOURS = [(f"{p}_{i}", I) for i in range(1, 8) for p in ("hor", "min")]
_DISC = [(c, S) for c in (
    "disc_ver", "disc_oir", "disc_brazo", "disc_camin",
    "disc_apren", "disc_vest", "disc_habla", "disc_acti",
)]

VIVIENDAS = _struct([
    ("folioviv", S), ("anio", I), ("ubica_geo", S), ("entidad", S),
    ("tam_loc", S), ("est_dis", S), ("upm", S), ("factor", D),
])
HOGARES = _struct([
    ("folioviv", S), ("foliohog", S), ("anio", I), ("ing_cor", D),
    ("tot_integ", I), ("educa_jefe", S), ("factor", D), ("est_socio", I),
])
POBLACION = _struct(
    [("folioviv", S), ("foliohog", S), ("numren", S), ("anio", I)]
    + [(c, I) for c in (
        "parentesco", "sexo", "edad", "etnia", "hablaind", "edo_conyug",
        "asis_esc", "nivelaprob", "gradoaprob", "tipoesc", "tiene_b")]
    + [("otorg_b", S), ("no_asisb", S), ("trabajo_mp", I)]
    + _HOURS + [("disc1", I)] + _DISC
)
# The raw person table keeps the scholarship answer as text.
POBLACION_RAW = StructType([
    StructField(f.name, S if f.name == "tiene_b" else f.dataType, True)
    for f in POBLACION.fields
])
INGRESOS = _struct([
    ("folioviv", S), ("foliohog", S), ("numren", S), ("anio", I),
    ("clave", S), ("ing_tri", D),
])
GASTOS_PERSONA = _struct([
    ("folioviv", S), ("foliohog", S), ("numren", S), ("anio", I),
    ("clave", S), ("gas_nm_tri", D),
])
GASTOS_HOGAR = _struct([
    ("folioviv", S), ("foliohog", S), ("anio", I), ("clave", S),
    ("gasto_tri", D), ("gas_nm_tri", D),
])
CENSO = _struct([
    ("id_viv", S), ("id_persona", S), ("ent", S), ("edad", I),
    ("ingtrmen", D), ("factor", D), ("cobertura", I), ("asisten", I),
    ("nivacad", I), ("escolari", I), ("conact", I), ("sittra", I),
])
OFERTA = _struct([
    ("entidad", S), ("anio", I), ("razon_alumnos_escuelas", D),
    ("ratio_ems_ent", D), ("ratio_superior_ent", D),
])

DK = ("folioviv", "anio")
HK = ("folioviv", "foliohog", "anio")
PK = ("folioviv", "foliohog", "numren", "anio")
CENSUS_KEY = ("id_viv", "id_persona")


@dataclass(frozen=True)
class TableSpec:
    """What the loader needs to know about one clean table."""

    name: str
    schema: StructType
    required: tuple[str, ...]
    key: tuple[str, ...] | None = None
    parent: str | None = None
    parent_key: tuple[str, ...] = field(default_factory=tuple)
    wave: bool = True

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


SPECS = {
    "viviendas": TableSpec("viviendas", VIVIENDAS, DK, key=DK),
    "hogares": TableSpec("hogares", HOGARES, HK, key=HK,
                         parent="viviendas", parent_key=DK),
    "poblacion": TableSpec("poblacion", POBLACION, PK, key=PK,
                           parent="hogares", parent_key=HK),
    "ingresos": TableSpec("ingresos", INGRESOS, PK + ("clave",),
                          parent="poblacion", parent_key=PK),
    "gastos_persona": TableSpec("gastos_persona", GASTOS_PERSONA, PK,
                                parent="poblacion", parent_key=PK),
    "gastos_hogar": TableSpec("gastos_hogar", GASTOS_HOGAR, HK,
                              parent="hogares", parent_key=HK),
    "censo_2020": TableSpec("censo_2020", CENSO, CENSUS_KEY,
                            key=CENSUS_KEY, wave=False),
}

# Parents before children.
SURVEY_LOAD_ORDER = (
    "viviendas", "hogares", "poblacion", "ingresos", "gastos_persona", "gastos_hogar",
)
