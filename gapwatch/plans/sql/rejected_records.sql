SELECT partition, "offset", reason FROM checked WHERE reason IS NOT NULL
