SELECT roll_no, CASE WHEN attendance IS NULL OR attendance <> 'p' OR marks IS NULL OR marks = 0 THEN 'ABSENT_OR_ZERO'
  WHEN marks >= 90 THEN 'A+' WHEN marks >= 80 THEN 'A' WHEN marks >= 70 THEN 'B' WHEN marks >= 41 THEN 'C' ELSE 'NO_GRADE' END AS grade
FROM exam_marks
