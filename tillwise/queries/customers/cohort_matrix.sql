SELECT *
FROM (SELECT cohort, cohort_size, 'm' || period_number AS period, retention FROM $cohort_retention)
PIVOT (max(retention) FOR period IN (
    'm0', 'm1', 'm2', 'm3', 'm4', 'm5', 'm6', 'm7', 'm8', 'm9',
    'm10', 'm11', 'm12', 'm13', 'm14', 'm15', 'm16', 'm17', 'm18', 'm19',
    'm20', 'm21', 'm22', 'm23', 'm24', 'm25', 'm26', 'm27', 'm28', 'm29'
))
