"""Column names for the scanner's sensors and their derived features."""

# Maps each sensor's column name to its header in the scanner's export.
HEADERS = {
    "ambient_air_temp": "Temperatura do ar ambiente",
    "rpm_raw": "Rotação do motor - RPM",
    "calc_load": "Carga calculada do motor",
    "ltft_b1": "Ajuste de combustível de longo prazo - Banco 1",
    "intake_air_temp": "Temperatura do ar admitido - ACT",
    "coolant_temp": "Temperatura do líquido de arrefecimento do motor - CTS",
    "stft_b1": "Ajuste de combustível de curto prazo - Banco 1",
    "lambda_b1s2": "Sonda lambda - Banco 1, sensor 2",
    "baro_pressure": "Pressão barométrica",
    "voltage": "Tensão do módulo",
    "tps_rel": "Posição relativa da borboleta - TPS",
    "tps_abs": "Posição absoluta da borboleta - TPS",
    "tps_abs_b": "Posição absoluta da borboleta - Sensor B",
    "lambda_b1s1": "Sonda lambda - Banco 1, sensor 1",
    "stft_b1s1": "Ajuste de combustível de curto prazo - Banco 1, sensor 1",
    "map_raw": "Pressão no coletor de admissão - MAP",
    "fuel_status": "Estado do sistema de combustível",
    "abs_load": "Carga absoluta do motor",
    "dtc_count": "Nº de falhas na memória",
    "altitude": "Altitude",
}

SENSORS = tuple(HEADERS)
TEXT_SENSOR = "fuel_status"
NUMERIC_SENSORS = tuple(sensor for sensor in SENSORS if sensor != TEXT_SENSOR)

# Without these the driving conditions are unknown, so a log cannot be interpreted.
MANDATORY_SENSORS = ("altitude", "calc_load", "coolant_temp", "rpm_raw")
# Sensors for the three rich-idle indicators, followed by all inputs to the fault rule.
RICH_SENSORS = ("stft_b1", "lambda_b1s1", "rpm_raw")
RULE_SENSORS = (*RICH_SENSORS, "voltage")

MAIN_FEATURES = (
    "stft_pct",
    "stft_rolling_mean",
    "stft_rolling_std",
    "stft_ema",
    "stft_low_flag",
    "lambda_v",
    "lambda_rolling_mean",
    "lambda_rich_flag",
    "map_mbar",
    "map_rolling_mean",
    "map_rolling_std",
    "rpm",
    "is_idle",
    "rpm_delta",
    "rpm_jerk",
    "module_voltage",
    "voltage_low_flag",
    "voltage_rolling_min",
    "calc_load_pct",
    "calc_load_rolling_mean",
    "rich_idle_score",
    "low_battery_score",
)
# Populated only for logs whose scanner reports fuel trim per probe instead of per bank.
SUBSTITUTE_FEATURES = ("stft_sensor_pct", "stft_sensor_low_flag")
FEATURES = MAIN_FEATURES + SUBSTITUTE_FEATURES

# The 41 columns that the anomaly models are fitted on.
MODEL_FEATURES = NUMERIC_SENSORS + MAIN_FEATURES

FRAME_KEY = ("log_id", "frame_idx")
