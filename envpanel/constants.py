"""Names shared by every stage: measures, key columns and fixed parameters."""

# The eleven model features, in the model's feature order.
MEASURES = ["AQI", "PRESS", "TEMP", "RH_DP", "NO", "CO", "so2", "Ozone", "PM10", "WIND", "LEAD"]

# Measures delivered as monthly weather series rather than daily monitor readings.
WEATHER_MEASURES = ["AQI", "PRESS", "TEMP", "RH_DP", "WIND"]

# Measures delivered as daily monitor readings.
POLLUTANT_MEASURES = ["NO", "CO", "so2", "Ozone", "PM10", "LEAD"]

# Gases averaged only over the months that have an ozone reading (the gas panel is ozone-anchored).
OZONE_ANCHORED_GASES = ["NO", "CO", "so2"]

# Key columns of the county panels.
COUNTY = "County_Name"
STATE = "State_Name"
KEYS = [COUNTY, STATE]
SERIES_KEYS = [COUNTY, STATE, "measure"]

# Key columns of the storm impact tables.
IMPACT_KEYS = ["CZ_Name", "State"]

# Annual disaster labels, one per impact metric.
LABELS = ["Disasters_By_Count", "Disasters_By_Damage", "Disasters_By_Deaths", "Disasters_By_Injuries"]
COUNT_LABEL = "Disasters_By_Count"

# Forecasting defaults: history start, horizon, tail length, minimum history.
HISTORY_START = "2010-01-01"
HORIZON_MONTHS = 139
TAIL_MONTHS = 142
MIN_POINTS = 30

# Projection years of future features and what-if scenarios.
BASE_YEAR = 2020
LAST_YEAR = 2030
