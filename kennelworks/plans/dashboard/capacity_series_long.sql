SELECT month, series, animals FROM ${gold_capacity_trends} UNPIVOT (animals FOR series IN (intakes, outcomes))
