-- uses: chat_turns
WITH ordered AS (
    SELECT *, row_number() OVER spoken AS place, lag(role, 1, 'nobody') OVER spoken || '>' || role AS move
    FROM chat_turns
    WINDOW spoken AS (PARTITION BY conv_id ORDER BY turn NULLS LAST, role, text)
)
SELECT
    conv_id,
    count(*) AS n_turns,
    sha256(string_agg(role || chr(10) || text || chr(10), '' ORDER BY place)) AS turns_sha256,
    CAST(sum(if(role = 'assistant', length(text), 0)) AS bigint) AS loss_chars,
    sha256(string_agg(if(role = 'assistant', text, ''), '' ORDER BY place)) AS loss_sha256,
    CAST(sum(
        length('<|im_start|><|im_end|>') + 1
        + length(regexp_replace(role || chr(10) || text, '␛|<\|(im_start|im_end|endoftext)\|>', '␛0;', 'g'))
    ) AS bigint) AS formatted_chars,
    CASE
        WHEN NOT bool_and(move IN (
            'nobody>system', 'nobody>user', 'system>user', 'user>assistant',
            'assistant>user', 'assistant>tool', 'tool>tool', 'tool>assistant'
        )) THEN 'out_of_order'
        WHEN arg_max(role, place) != 'assistant' THEN 'unfinished'
    END AS problem
FROM ordered
GROUP BY conv_id
