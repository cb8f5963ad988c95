"""Table schemas: column names and types of the Silver and Gold tables."""

from __future__ import annotations

from pyspark.sql import types as T


_TYPES = {
    "string": T.StringType(),
    "date": T.DateType(),
    "timestamp": T.TimestampType(),
    "double": T.DoubleType(),
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "boolean": T.BooleanType(),
}


def _schema(spec: str) -> T.StructType:
    fields = []
    for item in spec.split(","):
        name, kind = item.split()
        fields.append(T.StructField(name, _TYPES[kind], True))
    return T.StructType(fields)


SILVER_LOAD = _schema(
    "area_carga string, data_referencia date, referencia_utc timestamp, ano string, mes string,"
    " carga_global_mwmed double, carga_global_sem_mmgd_mwmed double, carga_mmgd_mwmed double,"
    " carga_global_consistida_mwmed double, consistencia_mwmed double, carga_supervisionada_mwmed double,"
    " carga_nao_supervisionada_mwmed double, data_ingestao_utc timestamp, _source_file string"
)
SILVER_LOAD_KEY = ("area_carga", "referencia_utc")
SILVER_LOAD_PARTITIONS = ("area_carga", "ano", "mes")

# Measures of the weather table, in column order.
WEATHER_MEASURES = (
    "precipitacao_total_mm",
    "temperatura_ar_c",
    "temperatura_max_c",
    "temperatura_min_c",
    "umidade_relativa_pct",
    "umidade_max_pct",
    "umidade_min_pct",
    "radiacao_global_kj_m2",
    "vento_velocidade_ms",
    "vento_direcao_graus",
    "pressao_atm_estacao_mb",
)

SILVER_WEATHER = _schema(
    "area_carga string, regiao_inmet string, uf string, estacao_nome string, codigo_estacao string,"
    " latitude double, longitude double, altitude_m double, data_hora_utc timestamp, data_referencia date,"
    " ano string, mes string, "
    + ", ".join(f"{m} double" for m in WEATHER_MEASURES)
    + ", _source_file string"
)
SILVER_WEATHER_KEY = ("codigo_estacao", "data_hora_utc")
SILVER_WEATHER_PARTITIONS = ("area_carga", "uf", "ano", "mes")

DAILY_LOAD = _schema(
    "area_carga string, data_referencia date, qtd_medicoes bigint, primeira_medicao_utc timestamp,"
    " ultima_medicao_utc timestamp, carga_media_mwmed double, carga_minima_mwmed double,"
    " carga_maxima_mwmed double, amplitude_carga_mwmed double, carga_mmgd_media_mwmed double,"
    " carga_supervisionada_media_mwmed double, carga_nao_supervisionada_media_mwmed double,"
    " ano string, mes string"
)

DAILY_WEATHER = _schema(
    "area_carga string, data_referencia date, qtd_observacoes_horarias bigint, qtd_estacoes bigint,"
    " temperatura_media_c double, temperatura_max_observada_c double, temperatura_min_observada_c double,"
    " temperatura_max_media_estacoes_c double, temperatura_min_media_estacoes_c double,"
    " umidade_media_pct double, precipitacao_total_mm double, radiacao_media_kj_m2 double,"
    " vento_velocidade_media_ms double, ano string, mes string"
)

LOAD_WEATHER_DAILY = _schema(
    "area_carga string, data_referencia date, qtd_medicoes_demanda bigint, carga_media_mwmed double,"
    " carga_minima_mwmed double, carga_maxima_mwmed double, amplitude_carga_mwmed double,"
    " qtd_observacoes_clima bigint, qtd_estacoes bigint, temperatura_media_c double,"
    " temperatura_max_observada_c double, temperatura_min_observada_c double, umidade_media_pct double,"
    " precipitacao_total_mm double, radiacao_media_kj_m2 double, vento_velocidade_media_ms double,"
    " carga_por_grau_mwmed double, ano string, mes string"
)

THRESHOLDS = _schema(
    "area_carga string, p95_carga_media_mwmed double, p95_carga_maxima_mwmed double,"
    " p90_amplitude_carga_mwmed double, p90_temperatura_media_c double, p90_temperatura_max_c double"
)

CRITICAL_DAYS = _schema(
    "area_carga string, data_referencia date, qtd_medicoes_demanda bigint, qtd_observacoes_clima bigint,"
    " qtd_estacoes bigint, carga_media_mwmed double, carga_minima_mwmed double, carga_maxima_mwmed double,"
    " amplitude_carga_mwmed double, temperatura_media_c double, temperatura_max_observada_c double,"
    " temperatura_min_observada_c double, umidade_media_pct double, precipitacao_total_mm double,"
    " radiacao_media_kj_m2 double, vento_velocidade_media_ms double, p95_carga_media_mwmed double,"
    " p95_carga_maxima_mwmed double, p90_amplitude_carga_mwmed double, p90_temperatura_media_c double,"
    " p90_temperatura_max_c double, flag_carga_media_alta int, flag_pico_carga_alto int,"
    " flag_amplitude_alta int, flag_temperatura_media_alta int, flag_temperatura_maxima_alta int,"
    " risk_score int, nivel_risco string, ano string, mes string"
)

GOLD_PARTITIONS = ("ano", "mes")


def names(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields]
