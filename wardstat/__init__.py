"""Clinical records and patient-feedback analytics on Spark.

Jobs turn admissions, diagnoses, lab results, vital signs, notes, surveys
and portal chat logs into feature tables, models, rules and reports. Each
public function takes DataFrames (or a session and a table folder) and
returns a DataFrame; nothing is collected to the driver except bounded
model state and small statistics.
"""

__version__ = "0.1.1"
