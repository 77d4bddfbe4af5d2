-- include: sample_scoring
SELECT * FROM profiles
