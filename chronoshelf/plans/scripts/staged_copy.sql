-- Copies :source to :target by way of :staging, adding one literal row.
CREATE TABLE IDENTIFIER(:staging) (id BIGINT, val VARCHAR(10)) USING parquet;
INSERT INTO IDENTIFIER(:staging) SELECT id, val FROM IDENTIFIER(:source);
INSERT INTO IDENTIFIER(:staging) VALUES (20, 'x ; y');

CREATE TABLE IDENTIFIER(:target) (id BIGINT, val VARCHAR(10)) USING parquet;
INSERT INTO IDENTIFIER(:target) SELECT id, val FROM IDENTIFIER(:staging);
