"""Column names shared by the three stage tables and all operators."""

LAT = "address_latitude"
LON = "address_longitude"

# Initial turf assignment, based on density only, with the turf's size and list label.
INITIAL_TURF = "quadkey_size_flexibility"
INITIAL_COUNT = "turf_count_one"
INITIAL_LIST = "list_number"

# Final turf assignment, after small turfs are dissolved, with the turf's size and list label.
FINAL_TURF = "alternative_quadkey"
FINAL_COUNT = "turf_count_update"
FINAL_LIST = "alternative_list_number"

# Required input columns and output columns of a turf cut.
POINT_COLUMNS = ("id", "geo", LAT, LON, "quadkey")
CUT_COLUMNS = ("size", INITIAL_TURF, FINAL_TURF, FINAL_COUNT, FINAL_LIST)

# Target coordinates, aliased to the column names that the spatial searches expect.
POSITION = (f"{LAT} AS lat", f"{LON} AS lon")
