-- The profit types that each derived statement line adds and subtracts.
SELECT * FROM (VALUES
    ('Gross Margin', ['Sales Revenue'], ['Cost of Goods Sold']),
    ('Contribution Margin', ['Sales Revenue', 'Other Operating Revenue'],
        ['Cost of Goods Sold', 'Direct Operating Expenses']),
    ('EBITDA', ['Sales Revenue', 'Other Operating Revenue'],
        ['Cost of Goods Sold', 'Direct Operating Expenses', 'Operating Overheads']),
    ('Net Income', ['Sales Revenue', 'Other Operating Revenue', 'Other Income'],
        ['Cost of Goods Sold', 'Direct Operating Expenses', 'Operating Overheads', 'Other Expense'])
) AS lines (line, added, subtracted)
