-- Questions carrying a reference answer, copies collapsed.
SELECT DISTINCT question_id, question, reference_answer FROM questions WHERE reference_answer IS NOT NULL
