"""Column names and Spark types of the census extract, in file order.

Names are the lower-cased header names of the survey file (original spelling
kept); unmarked columns are strings with a leading blank in every value.
"""

CENSUS_COLUMNS = [
    ("age", "int"), ("workerclass", "string"), ("industrycode", "int"),
    ("occupationcode", "int"), ("education", "string"), ("wageperhour", "int"),
    ("student", "string"), ("maritalstatus", "string"), ("majorindustrycode", "string"),
    ("majoroccode", "string"), ("race", "string"), ("hispanicorigin", "string"),
    ("sex", "string"), ("memberofl", "string"), ("unemploymentreason", "string"),
    ("employmentstat", "string"), ("capttaingain", "int"), ("capitalloss", "int"),
    ("stockdivdend", "int"), ("taxfilerstat", "string"), ("previousresidence", "string"),
    ("previousstate", "string"), ("householdstat", "string"), ("householdsummary", "string"),
    ("instanceweight", "double"), ("migrationcodemsa", "string"),
    ("migrationcodechangereg", "string"), ("migrationcodemovereg", "string"),
    ("samehouse", "string"), ("migrationsunbelt", "string"), ("numberofemployee", "int"),
    ("familymemberunder18", "string"), ("fatherbirthcountry", "string"),
    ("motherbirthcountry", "string"), ("countryofbirth", "string"), ("citizenship", "string"),
    ("employmenttype", "int"), ("veteranadmin", "string"), ("vetranbenifits", "int"),
    ("weeksworked", "int"), ("year", "int"), ("income", "string"),
]


def census_ddl() -> str:
    return ", ".join(f"{n} {t}" for n, t in CENSUS_COLUMNS)
