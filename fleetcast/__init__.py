"""fleetcast: vehicle availability analytics on Spark.

Sightings of free vehicles (time, offset, longitude, latitude) are ingested
from landed GeoJSON snapshots or CSV uploads, placed on a fine 0.02-degree
grid and a coarse 0.05-degree serving tiling, turned into weekly profiles and
per-tile availability series, cleaned and scaled, used to fit trees, linear
models and small per-tile neural networks, and finally used to score
"how easy is it to find a vehicle here at this time?" requests.

Every operator is a DataFrame -> DataFrame function or a Column builder, so
the whole pipeline stays inside Catalyst plans and runs on any cluster size.
"""

__version__ = "0.1.0"
