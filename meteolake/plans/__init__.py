"""Complete jobs.  Each public function takes a session and the folder of
input tables (``observations``, ``city_zones``, ``city_attributes``,
``gazetteer`` as Parquet) and returns the result as a lazy DataFrame."""
