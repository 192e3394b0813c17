"""Time tracking, payroll, and labour metrics normalised by location size."""
