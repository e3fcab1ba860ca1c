-- Asks, askers and first ask per question text, ignoring case and spacing.
WITH q AS (SELECT DISTINCT question_id, asked_at, asked_by, question FROM questions),
n AS (
  SELECT question_id, asked_at, asked_by,
         lower(trim(regexp_replace(question,
           '[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]+',
           ' ', 'g'))) AS question_norm
  FROM q
)
SELECT question_norm, count(*) AS n_asks, count(DISTINCT asked_by) AS n_askers, min(asked_at) AS first_asked_at
FROM n WHERE question_norm <> '' GROUP BY question_norm
