"""Constants for the premises census: column names, schemas, cleaning rules and study settings."""

ROW_ID = "row_id"
PREMISES_ID = "id_local"
# Alternative names of the premises id column in files with a malformed header.
PREMISES_ID_ALIASES = ("id_local_twin", "?id_local")
PERIOD = "fecha_reporte"
YEAR = "anio"
MONTH = "mes"
DISTRICT_ID = "id_distrito_local"
AREA_ID = "id_barrio_local"
AREA_NAME = "desc_barrio_local"
ACCESS = "desc_tipo_acceso_local"
SECTION = "desc_seccion"
SIGN = "rotulo"
STATUS = "desc_situacion_local"
RECODED_STATUS = "desc_situacion_recodificada"
LABEL = "actividad"
EASTING = "coordenada_x_local"
NORTHING = "coordenada_y_local"
LATITUDE = "latitud_local"
LONGITUDE = "longitud_local"
INCOME = "renta_media"
POPULATION = "total_poblacion"

UTM_ZONE = 30
FIRST_TEST_PERIOD = 202401
SEED = 12345

AREA_COLUMNS = (DISTRICT_ID, "desc_distrito_local", AREA_ID, AREA_NAME)
CODE_COLUMNS = ("id_seccion", "id_division", "id_epigrafe")
INDICATOR_KEYS = (AREA_ID, YEAR)
INDICATORS = (INCOME, POPULATION)
CATEGORICAL_COLUMNS = (AREA_NAME, ACCESS, SECTION)
MAX_LEVELS = 30

TEXT_COLUMNS = (
    "desc_distrito_local",
    "desc_barrio_local",
    "desc_tipo_acceso_local",
    "desc_situacion_local",
    "clase_vial_edificio",
    "desc_vial_edificio",
    "clase_vial_acceso",
    "desc_vial_acceso",
    "rotulo",
    "desc_seccion",
    "desc_division",
    "desc_epigrafe",
)

# The columns of the modelling panel, in order.
PANEL_COLUMNS = (
    ROW_ID,
    PREMISES_ID,
    PERIOD,
    *AREA_COLUMNS,
    LATITUDE,
    LONGITUDE,
    ACCESS,
    STATUS,
    SIGN,
    "id_seccion",
    SECTION,
    "id_epigrafe",
    LABEL,
    *INDICATORS,
)

# Address fields and codes that are not used after cleaning.
UNUSED_COLUMNS = (
    "cod_barrio_local",
    "id_tipo_acceso_local",
    "nom_acceso",
    "num_acceso",
    "cal_acceso",
)

# Replacements for known misspellings and encoding errors, applied in order.
TEXT_CORRECTIONS = (
    ("ratulo", "rotulo"),
    ("s/r", "sin rotulo"),
    ("sr", "sin rotulo"),
    ("sin rotulo", "sin actividad"),
    ("hosteleraa", "hosteleria"),
    ("educacian", "educacion"),
    ("cientaficas", "cientificas"),
    (
        "actividades administrativas y servicios auxliares",
        "actividades administrativas y servicios auxiliares",
    ),
    ("construccian", "construccion"),
    ("caaada", "cañada"),
    ("caaaada", "cañada"),
)

# Mapping from cleaned status to recoded status. Only ACTIVE_STATUS is labelled 1.
ACTIVE_STATUS = "Abierto"
STATUS_RECODING = {
    "abierto": "Abierto",
    "cerrado": "Inactivo",
    "baja": "Inactivo",
    "baja reunificacion": "Inactivo",
    "uso vivienda": "Inactivo",
    "en obras": "Inactivo",
    "baja pc asociado": "Inactivo",
    "baja reunificacia3n": "baja reunificacion",
    "baja reunificaciaa3n": "baja reunificacion",
}

# Canonical name, by id, for neighbourhoods that appear under several names.
AREA_RENAMES = {206: "palos de la frontera"}

# Identifier, location and target-leakage columns, matched by name, prefix or substring.
LEAKY_COLUMNS = (
    "row_id",
    "actividad",
    "fecha_reporte",
    "Fecha_Reporte",
    "Mes",
    "Año",
    "rotulo",
    "clase_vial_acceso",
    "desc_vial_acceso",
    "nom_acceso",
    "num_acceso",
    "cal_acceso",
    "cod_barrio_local",
    "desc_epigrafe",
    "desc_division",
    "desc_situacion_local",
)
LEAKY_PREFIXES = (
    "id_",
    "cod_barrio_local_",
    "latitud_local",
    "longitud_local",
    "desc_epigrafe_",
    "desc_division_",
)
DISTRICT_SUBSTRING = "distrito"

# Schema of a monthly census file.
CENSUS_FILE_COLUMNS = {
    "id_local": "bigint",
    "fecha_reporte": "int",
    "id_distrito_local": "bigint",
    "desc_distrito_local": "string",
    "id_barrio_local": "bigint",
    "desc_barrio_local": "string",
    "cod_barrio_local": "string",
    "coordenada_x_local": "string",
    "coordenada_y_local": "string",
    "id_tipo_acceso_local": "string",
    "desc_tipo_acceso_local": "string",
    "desc_situacion_local": "string",
    "clase_vial_edificio": "string",
    "desc_vial_edificio": "string",
    "clase_vial_acceso": "string",
    "desc_vial_acceso": "string",
    "nom_acceso": "string",
    "num_acceso": "string",
    "cal_acceso": "string",
    "rotulo": "string",
    "id_seccion": "string",
    "desc_seccion": "string",
    "id_division": "string",
    "desc_division": "string",
    "id_epigrafe": "string",
    "desc_epigrafe": "string",
}

# Schema of a cleaned panel file, with column names exactly as they appear in its header.
PANEL_FILE_COLUMNS = {
    "id_local": "bigint",
    "Fecha_Reporte": "int",
    "id_distrito_local": "bigint",
    "desc_distrito_local": "string",
    "id_barrio_local": "bigint",
    "desc_barrio_local": "string",
    "latitud_local": "double",
    "longitud_local": "double",
    "desc_tipo_acceso_local": "string",
    "desc_situacion_local": "string",
    "rotulo": "string",
    "id_seccion": "string",
    "desc_seccion": "string",
    "id_epigrafe": "string",
    "Renta_Media": "double",
    "Total_Poblacion": "double",
    "actividad": "int",
}
REQUIRED_PANEL_HEADERS = (
    "actividad",
    "Renta_Media",
    "Total_Poblacion",
    "Fecha_Reporte",
)
