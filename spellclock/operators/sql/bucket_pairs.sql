SELECT * FROM (VALUES
    ('morning', 'afternoon'), ('morning', 'evening'), ('morning', 'night'),
    ('afternoon', 'evening'), ('afternoon', 'night'), ('evening', 'night')
) AS pairs (bucket_1, bucket_2)
