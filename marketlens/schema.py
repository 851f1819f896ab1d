"""Column names of the traffic extract and of the tables derived from it."""

# Text columns of the monthly traffic extract, in file order (record number excluded).
RAW_TEXT_COLUMNS = [
    "EMPRESA_SIGLA", "EMPRESA_NOME", "EMPRESA_NACIONALIDADE", "ANO", "MES",
    "AEROPORTO_DE_ORIGEM_SIGLA", "AEROPORTO_DE_ORIGEM_NOME", "AEROPORTO_DE_ORIGEM_UF",
    "AEROPORTO_DE_ORIGEM_REGIAO", "AEROPORTO_DE_ORIGEM_PAIS", "AEROPORTO_DE_ORIGEM_CONTINENTE",
    "AEROPORTO_DE_DESTINO_SIGLA", "AEROPORTO_DE_DESTINO_NOME", "AEROPORTO_DE_DESTINO_UF",
    "AEROPORTO_DE_DESTINO_REGIAO", "AEROPORTO_DE_DESTINO_PAIS", "AEROPORTO_DE_DESTINO_CONTINENTE",
    "NATUREZA", "GRUPO_DE_VOO", "PASSAGEIROS_PAGOS", "PASSAGEIROS_GRATIS", "CARGA_PAGA_KG",
    "CARGA_GRATIS_KG", "CORREIO_KG", "ASK", "RPK", "ATK", "RTK", "COMBUSTIVEL_LITROS",
    "DISTANCIA_VOADA_KM", "DECOLAGENS", "CARGA_PAGA_KM", "CARGA_GRATIS_KM", "CORREIO_KM",
    "ASSENTOS", "PAYLOAD", "HORAS_VOADAS", "BAGAGEM_KG",
]

RECORD_NUMBER = "LINHA_DADOS"

# Lines before the first record in the published file: a preamble line and the header.
LINES_BEFORE_FIRST_RECORD = 2

COMPANY_TEXT = ["EMPRESA_SIGLA", "EMPRESA_NOME", "EMPRESA_NACIONALIDADE"]
ORIGIN_TEXT = [
    "AEROPORTO_DE_ORIGEM_SIGLA", "AEROPORTO_DE_ORIGEM_NOME", "AEROPORTO_DE_ORIGEM_UF",
    "AEROPORTO_DE_ORIGEM_REGIAO", "AEROPORTO_DE_ORIGEM_PAIS",
]
DESTINATION_TEXT = [
    "AEROPORTO_DE_DESTINO_SIGLA", "AEROPORTO_DE_DESTINO_NOME", "AEROPORTO_DE_DESTINO_UF",
    "AEROPORTO_DE_DESTINO_REGIAO", "AEROPORTO_DE_DESTINO_PAIS",
]
CATEGORY_TEXT = ["NATUREZA", "GRUPO_DE_VOO"]
TEXT_COLUMNS = COMPANY_TEXT + ORIGIN_TEXT + DESTINATION_TEXT + CATEGORY_TEXT

INTEGER_COLUMNS = [
    "ANO", "MES", "PASSAGEIROS_PAGOS", "PASSAGEIROS_GRATIS", "ASSENTOS", "DECOLAGENS",
    "ASK", "RPK", "DISTANCIA_VOADA_KM", "COMBUSTIVEL_LITROS",
]
DECIMAL_COMMA_COLUMNS = ["HORAS_VOADAS"]

# The 26 extract columns the jobs read.
READ_COLUMNS = TEXT_COLUMNS + INTEGER_COLUMNS + DECIMAL_COMMA_COLUMNS

ORIGIN_CODE = "AEROPORTO_DE_ORIGEM_SIGLA"
DESTINATION_CODE = "AEROPORTO_DE_DESTINO_SIGLA"
ORIGIN_NAME = "AEROPORTO_DE_ORIGEM_NOME"
DESTINATION_NAME = "AEROPORTO_DE_DESTINO_NOME"
ROUTE = "ROTA_DIRECIONAL"
COMPANY = "EMPRESA_ID"
PERIOD = "PERIODO"

PREPARED_FLAGS = [
    "FLAG_VOO_REGULAR", "FLAG_EVIDENCIA_TRANSPORTE_PASSAGEIROS", "FLAG_UNIVERSO_MVP",
    "FLAG_COMBUSTIVEL_NEGATIVO",
]

PREPARED_COLUMNS = (
    [RECORD_NUMBER] + TEXT_COLUMNS + INTEGER_COLUMNS + DECIMAL_COMMA_COLUMNS
    + [PERIOD, COMPANY, ROUTE] + PREPARED_FLAGS
)

# The monthly directional route × company × category grain of the processed table.
DIMENSIONS = [
    "ANO", "MES", PERIOD, COMPANY, "EMPRESA_SIGLA", "EMPRESA_NOME", "EMPRESA_NACIONALIDADE",
    ROUTE,
] + ORIGIN_TEXT + DESTINATION_TEXT + CATEGORY_TEXT

# Additive measures summed at the grain, and the five main ones used by the metrics.
SUMMED_MEASURES = ["PASSAGEIROS_PAGOS", "ASSENTOS", "DECOLAGENS", "ASK", "RPK", "COMBUSTIVEL_LITROS"]
MAIN_MEASURES = ["PASSAGEIROS_PAGOS", "ASSENTOS", "DECOLAGENS", "ASK", "RPK"]

AGGREGATED_COLUMNS = DIMENSIONS + SUMMED_MEASURES + [
    "QTD_REGISTROS_FONTE", *PREPARED_FLAGS, "QTD_REGISTROS_COMBUSTIVEL_NEGATIVO",
    "COMBUSTIVEL_NEGATIVO_MIN",
]
PROCESSED_COLUMNS = AGGREGATED_COLUMNS + ["FLAG_POSSIVEL_OUTLIER"]

UNIVERSE_COLUMNS = [
    "ESCOPO_GEOGRAFICO", "FLAG_HISTORICO_PASSAGEIROS_ROTA_EMPRESA", "FLAG_ROTA_OD_VALIDA",
    "FLAG_REGULAR_PASSAGEIROS_HISTORICO", "FLAG_CANDIDATO_MVP_DOMESTICO",
    "FLAG_UNIVERSO_MVP_RECOMENDADO", "FLAG_UNIVERSO_REGULAR_COM_INTERNACIONAL",
]

ANOMALY_FLAGS = [
    "FLAG_RPK_MAIOR_ASK", "FLAG_PASSAGEIROS_MAIOR_ASSENTOS", "FLAG_ASK_ZERO_RPK_POSITIVO",
    "FLAG_DECOLAGENS_ZERO_PASSAGEIROS_POSITIVOS", "FLAG_ASSENTOS_ZERO_PASSAGEIROS_POSITIVOS",
]
PRODUCT_FLAGS = ["FLAG_UNIVERSO_MVP_V2", "FLAG_REGISTRO_RECUPERADO_MVP_V2"] + ANOMALY_FLAGS

UNIVERSE_FLAGGED_COLUMNS = PROCESSED_COLUMNS + UNIVERSE_COLUMNS
PRODUCT_COLUMNS = UNIVERSE_FLAGGED_COLUMNS + PRODUCT_FLAGS

HOME_COUNTRY = "BRASIL"
REGULAR = "REGULAR"
DOMESTIC_NATURE = "DOMÉSTICA"

SCOPE_DOMESTIC = "DOMESTICA_BRASILEIRA"
SCOPE_INTERNATIONAL = "INTERNACIONAL_ENVOLVE_BRASIL"
SCOPE_OTHER = "DEMAIS_CASOS"
