"""Models for cohort membership propensity, dropout prediction and ID anomaly detection.

All models expect the ID column to be named ``did``.
"""
