"""Batch reports and jobs. Each public function takes ``(spark, tables_dir)``
(plus keyword parameters with the documented defaults) and returns a lazy
DataFrame; nothing is collected to the driver."""
