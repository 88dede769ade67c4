"""Fixed code tables and bin edges used by the preparation jobs.

The values below must stay exactly as written: downstream classifiers were
trained against these codes.
"""

from __future__ import annotations

# Sensor limits per series: (minimum, maximum); a value on a limit is normal.
SERIES_LIMITS = {
    "inlet_temp": (30.0, 50.0),
    "outlet_temp": (50.0, 80.0),
    "pressure": (4.0, 8.0),
    "flow": (80.0, 160.0),
    "power": (100.0, 180.0),
    "vibration": (0.0, 6.0),
    "humidity": (20.0, 70.0),
    "door_open": (0.0, 1.0),
}
KNOWN_SERIES = list(SERIES_LIMITS)

# Loans: years in current job -> tenure code.
YEARS_IN_JOB_CODES = {
    "< 1 year": 0, "n/a": 0,
    "1 year": 1, "2 years": 1, "3 years": 1, "4 years": 1,
    "5 years": 2, "6 years": 2, "7 years": 2,
    "8 years": 3, "9 years": 3,
    "10+ years": 4,
}

# Loans: purpose text -> purpose code (exact text).
PURPOSE_CODES = {
    "other": 0, "Other": 0, "major_purchase": 0,
    "moving": 1, "vacation": 1, "Take a Trip": 1,
    "Business Loan": 2, "small_business": 2,
    "Home Improvements": 3, "Buy a Car": 3, "Buy House": 3,
    "Debt Consolidation": 4,
    "Educational Expenses": 5, "wedding": 5, "Medical Bills": 5, "renewable_energy": 5,
}

# HR: survey satisfaction bands, closed ranges (lo, hi, code).
SATISFACTION_BANDS = [(0.0, 0.25, 1), (0.26, 0.50, 2), (0.51, 0.75, 3), (0.76, 1.0, 4)]

ATTRITION_CODES = {"Yes": 1, "No": 0}
SALARY_CODES = {"low": 0, "medium": 1, "high": 2}
BUSINESS_TRAVEL_CODES = {"Non-Travel": 0, "Travel_Rarely": 1, "Travel_Frequently": 2}
GENDER_CODES = {"Female": 0, "Male": 1}
MARITAL_STATUS_CODES = {"Single": 0, "Married": 1, "Divorced": 2}
OVERTIME_CODES = {"No": 0, "Yes": 1}
EDUCATION_FIELD_CODES = {
    "Life Sciences": 0, "Other": 1, "Medical": 2, "Marketing": 3,
    "Technical Degree": 4, "Human Resources": 5,
}
JOB_ROLE_CODES = {
    "Sales Executive": 0, "Research Scientist": 1, "Laboratory Technician": 2,
    "Manufacturing Director": 3, "Healthcare Representative": 4, "Manager": 5,
    "Sales Representative": 6, "Research Director": 7, "Human Resources": 8,
}
# HR: employee department names renamed to the survey's names, then coded from 1.
DEPARTMENT_RENAMES = {"Sales": "sales", "Research & Development": "RandD", "Human Resources": "hr"}
DEPARTMENT_CODES = {
    "sales": 1, "RandD": 2, "hr": 3, "accounting": 4, "technical": 5,
    "support": 6, "management": 7, "IT": 8, "product_mng": 9, "marketing": 10,
}
INCOME_PERCENTILES = [0.33, 0.66]
MONTHLY_RATE_PERCENTILES = [0.20, 0.40, 0.60, 0.80]

# Students: categorical codes as strings, counting from "0".
STUDENT_CODES = {
    "gender": {"F": "0", "M": "1"},
    "Semester": {"F": "0", "S": "1"},
    "SectionID": {"A": "0", "B": "1", "C": "2", "c": "2"},
    "Relation": {"Father": "0", "Mum": "1"},
    "StudentAbsenceDays": {"Under-7": "0", "Above-7": "1"},
    "ParentschoolSatisfaction": {"Bad": "0", "Good": "1"},
    "ParentAnsweringSurvey": {"No": "0", "Yes": "1"},
    "StageID": {"lowerlevel": "0", "MiddleSchool": "1", "HighSchool": "2"},
}
CLASS_LABELS = {"H": "High", "M": "Medium", "L": "Low"}
ACTIVITY_EDGES = [10, 20, 30, 40, 50, 60, 70, 80, 90, 100]
ACTIVITY_COLUMNS = ["raisedhands", "VisITedResources", "AnnouncementsView", "Discussion"]
# Grade words for scores in (0, 25], (25, 50], (50, 75], (75, 100].
GRADE_EDGES = [0, 25, 50, 75, 100]
GRADE_LABELS = ["Low", "Okay", "Good", "Great"]

# Buyers: age and yearly-income bin edges, home-owner labels.
AGE_EDGES = [23, 30, 37, 44, 51, 58, 65]
INCOME_EDGES = [45000, 70000, 90000, 120000]
HOME_OWNER_LABELS = {"1": "Yes", "0": "No"}
# Length of a mean Gregorian year in seconds (365.2425 days).
SECONDS_PER_YEAR = 31556952

# Reviews: stop words removed before lower-casing (exact, case-sensitive).
REVIEW_STOP_WORDS = ["a", "and", "i", "is", "it", "not", "of", "the", "this", "to", "very", "was"]
