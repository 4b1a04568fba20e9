"""Survey codes, constants and parameter presets.

Values here must match the survey's published coding; they are stated
plainly so that a reader can check them against the questionnaire.
"""

from __future__ import annotations

# Waves of the household survey held in the stacked tables.
WAVES = (2018, 2024)

# Price index of 2024 relative to 2018 = 100; 2024 amounts are multiplied by
# 100 / index to express them in 2018 prices. Other waves are left as they are.
PRICE_INDEX = {2024: 133.543876114864}

# Regions of the country by two-digit state code, in the order they are tested.
# Any state not listed (or NULL) is 'Desconocido'.
REGIONS = (
    ("Norte", ("02", "05", "08", "19", "26", "28")),
    ("Norte-occidente", ("03", "10", "18", "25", "32")),
    ("Centro-norte", ("01", "06", "14", "16", "24")),
    ("Centro", ("09", "11", "13", "15", "17", "21", "22", "29")),
    ("Sur", ("04", "07", "12", "20", "23", "27", "30", "31")),
)
UNKNOWN_REGION = "Desconocido"

# Household spending codes for internet and phone services.
INTERNET_CODES = ("R008", "R010", "R011")

# Income code of wages and salaries.
WAGE_CODE = "P001"

# Kinship codes: head, spouse and the children of the head.
HEAD = 101
SPOUSE = 201
CHILDREN = (301, 302, 303, 304)

# Household size cap.
MAX_HOUSEHOLD_SIZE = 10

# Locality size code of rural places.
RURAL_LOCALITY = "4"

# Attendance labels by asis_esc code.
ATTENDANCE_LABELS = {1: "Asiste", 2: "No asiste"}
NOT_ATTENDING = "No asiste"

# Sex labels by sexo code; internet labels by flag.
SEX_LABELS = {1: "Hombre", 2: "Mujer"}
INTERNET_LABELS = {1: "Sí", 0: "No"}

# 2024 difficulty items; answers '3' and '4' (a lot, cannot) mean a disability.
DISABILITY_ITEMS = (
    "disc_ver", "disc_oir", "disc_brazo", "disc_camin",
    "disc_apren", "disc_vest", "disc_habla", "disc_acti",
)
DISABILITY_ANSWERS = ("3", "4")

# Census: covered dwellings, and the twelve columns a census delivery must carry.
CENSUS_COVERED = (1, 2)
CENSUS_REQUIRED_COLUMNS = (
    "id_viv", "id_persona", "ent", "edad", "ingtrmen", "factor",
    "cobertura", "asisten", "nivacad", "escolari", "conact", "sittra",
)
# Census income above this is a not-stated code.
CENSUS_MAX_STATED_INCOME = 888887

# The four model cohorts: (wave, youngest age, oldest age).
COHORTS = ((2018, 15, 17), (2018, 18, 24), (2024, 15, 17), (2024, 18, 24))
UPPER_SECONDARY_MAX_AGE = 17

# Quantiles used to trim each cohort.
TRIM_QUANTILES = (0.01, 0.99)

# Model terms shared by every cohort, in report order.
MODEL_NUMERIC_TERMS = (
    "discapacidad", "horas_no_estudio", "ln_ingreso", "internet", "hombre",
    "edad", "indigena", "urbano", "tot_integ_num", "razon_alumnos_escuelas",
    "ratio_nivel", "pct_nivel",
)
MODEL_FACTOR_TERMS = ("escolaridad_padres", "region")
MODEL_RESPONSE = "asis_esc_bin"
MODEL_WEIGHT = "factor"
MODEL_CLUSTER = "upm"

# Two-sided 95% normal critical value.
Z_95 = 1.959964

# Survey module file stem -> clean table.
MODULE_TABLES = {
    "viviendas": "viviendas",
    "concentradohogar": "hogares",
    "poblacion": "poblacion",
    "ingresos": "ingresos",
    "gastospersona": "gastos_persona",
    "gastoshogar": "gastos_hogar",
}
