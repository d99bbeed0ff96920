"""Small invented inputs for golden tests. All rows here are made up for the tests."""

from __future__ import annotations

# Clean sensor records. Line 1 is exactly 2024-01-01 00:00 UTC, line 5 exactly 2024-01-03 00:00 UTC;
# lines 2 and 4 are one millisecond inside those instants; line 6 is noon on 2024-01-03.
CLEAN_LINES = [
    '{"timestamp":1704067200000,"latitude":41.5,"longitude":-87.5,"geohash":"g1","features":{"parameter":"temperature","node_id":"n1","value_hrf":100.0}}',
    '{"timestamp":1704067200001,"latitude":41.5,"longitude":-87.5,"geohash":"g1","features":{"parameter":"temperature","node_id":"n1","value_hrf":10.0}}',
    '{"timestamp":1704153600000,"latitude":41.75,"longitude":-87.25,"geohash":"g2","features":{"parameter":"temperature","node_id":"n2","value_hrf":20}}',
    '{"timestamp":1704239999999,"latitude":41.75,"longitude":-87.25,"geohash":"g2","features":{"parameter":"temperature","node_id":"n2","value_hrf":30.0}}',
    '{"timestamp":1704240000000,"latitude":41.75,"longitude":-87.25,"geohash":"g2","features":{"value_hrf":-50.0,"node_id":"n2","parameter":"temperature"}}',
    '{"timestamp":1704283200000,"latitude":41.5,"longitude":-87.5,"geohash":"g1","features":{"parameter":"temperature","node_id":"n1","value_hrf":100.0}}',
    '{"timestamp":1704153600000,"latitude":41.5,"longitude":-87.5,"geohash":"g1","features":{"parameter":"field_z","node_id":"n1","value_hrf":-5.0}}',
    '{"timestamp":1704153600000,"latitude":41.5,"longitude":-87.5,"geohash":"g1","features":{"parameter":"field_z","node_id":"n1","value_hrf":-2.0}}',
    '{"timestamp":"1704153600000","latitude":41.5,"longitude":-87.5,"geohash":"g1","features":{"parameter":"Temperature","node_id":"n1","value_hrf":"7.5","unit":"C"}}',
]

# Dirty sensor records; line 2 is blank on purpose.
DIRTY_LINES = [
    '{"timestamp":1704153600000,"features":{"parameter":"p"',
    "",
    '[{"timestamp":1704153600000,"features":{"parameter":"p","value_hrf":1}}]',
    '{"timestamp":1704153600000,"features":"text"}',
    '{"timestamp":1704153600000}',
    '{"timestamp":1704153600000,"features":{"parameter":null,"value_hrf":1}}',
    '{"timestamp":"soon","features":{"parameter":"p","value_hrf":50}}',
    '{"timestamp":9223372036854775807,"features":{"parameter":"p","value_hrf":1}}',
    '{"timestamp":1704153600000,"features":{"parameter":"p","value_hrf":"NA"}}',
    '{"timestamp":1704153600000,"features":{"parameter":"p","value_hrf":"NaN"}}',
    '{"timestamp":1704153600000,"features":{"parameter":"p"}}',
    '{"timestamp":1704153600000,"features":{"parameter":7,"value_hrf":1}}',
    '{"timestamp":1704153600000,"features":{"parameter":"q","parameter":"p","value_hrf":2}}',
    '{"timestamp":1704153600000,"features":{"parameter":"p","value_hrf":4}} trailing',
    '{"timestamp":1704153600000,"latitude":42,"features":{"parameter":"p","node_id":null,"value_hrf":60}}',
]

# More odd lines: byte-order mark, single quotes, bare NaN, CR, case of keys, escapes, nested keys.
ODD_LINES = [
    '﻿{"timestamp":1704153600000,"features":{"parameter":"p","value_hrf":1}}',
    "{'timestamp':1704153600000,'features':{'parameter':'p','value_hrf':1}}",
    '{"timestamp":1704153600000,"features":{"parameter":"p","value_hrf":NaN}}',
    '  {"timestamp":1704153600000,"features":{"parameter":"p","value_hrf":" 1.5e1 "}}\r',
    '{"Timestamp":1704153600000,"features":{"Parameter":"p","value_hrf":1}}',
    '{"timestamp":1704153600000,"features":{"parameter":"t\\u0065mp","value_hrf":"Infinity","flags":{"a":[1,2]}}}',
    '{"timestamp":1704153600000,"features":null}',
    '{"timestamp":1.704153600E+12,"features":{"parameter":"p","value_hrf":0.00042}}',
    'null',
    '{"timestamp":1704153600000,"features":{"parameter":"p","value_hrf":1}} {"a":1}',
]

# Text fixture: commas, hyphens, closing curly quotes and digits stay inside words.
TEXT_LINES = [
    'The cat; the cat, the "cat".',
    "it's\twell-known",
    "‘odd’ “pair” 3.14",
]
