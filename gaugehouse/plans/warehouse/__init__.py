"""The dimension, fact and temperature tables, and the loads that maintain them."""
