WITH items AS {{earliest_items}},
locations AS {{earliest_locations}},
codings AS {{latest_codings}},
amounts AS {{latest_coverage_amounts}},
units AS {{latest_units}}
SELECT * FROM {{assembled_items}}
