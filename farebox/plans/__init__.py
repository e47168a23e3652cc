"""Runnable jobs: each takes ``(spark, tables_dir)``, loads the transit tables,
applies the operators and returns a DataFrame. Jobs that change tables write
them to a fresh folder below the session's checkpoint root (or ``out_dir``)
and return what they wrote, read back, so the caller's plan starts from the
written files."""
