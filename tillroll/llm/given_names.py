"""Given names by which persons are found, by script and gender.

Names that are also common first words of a sentence or heading, such as May, Will or Hope, are left out; such
persons are found by a title.
"""

LEXICON = {
    ("latin", "female"): """Abena Abigail Ada Adele Adriana Agata Agnes Agnieszka Aisha Alejandra Alessandra Alexandra Alexandria Alexis Alice Alicia Alina Alison Allison Amanda Amelia Amélie Amina Amy Ana Anastasia Andrea Angela Angelina Anita Anja Anjali Anke Ann Anna Anne Annette Annika Antonia Astrid Audrey Aurélie Ava Ayşe Barbara Beata Beatrice Beatriz Becky Berta Beth Bettina Betty Beverly Birgit Brenda Bridget Brigitte Camila Camille Carla Carmen Carol Carolina Caroline Carolyn Catherine Cathy Cécile Cecilia Céline Chantal Charlotte Chiara Chloe Chloé Christina Christine Cindy Claire Clara Claudia Concepción Cristina Cynthia Dagmar Daniela Danielle Debbie Deborah Debra Denise Diana Diane Dolores Donna Dora Doris Dorothy Edith Eileen Elaine Eleanor Elena Elif Elisa Elisabeth Elise Élise Eliza Elizabeth Elke Ella Ellen Elsa Emilia Emily Emma Erica Erika Erin Esther Eva Evelyn Ewa Fang Fatima Fiona Frances Francesca Françoise Franziska Frida Gabriela Gabriele Gabriella Gabrielle Gemma Gerda Gertrud Gillian Gina Gisela Giulia Gloria Greta Gudrun Guadalupe Hanna Hannah Harriet Heather Heidi Heike Helen Helena Helene Hélène Helga Hilary Hilda Ida Ilse Ines Inés Inga Inge Ingrid Irene Iris Irma Isabel Isabella Isabelle Jacqueline Jamie Jana Jane Janet Janice Jasmin Jasmine Jean Jeanne Jennifer Jenny Jessica Jill Joan Joana Joanna Johanna Josephine Joyce Juana Judith Judy Julia Juliana Julie Juliette Jutta Karen Karin Karina Karla Katarzyna Kate Katharina Katherine Kathleen Kathryn Kathy Katie Katja Katrin Kayla Kelly Kerstin Kimberly Kirsten Klara Kristin Kristina Lakshmi Laura Lauren Layla Lea Léa Lena Leonie Leslie Leticia Lina Linda Lisa Liz Lois Lorena Lori Louise Lucia Lucía Lucie Lucy Luisa Lydia Madeleine Madison Magda Magdalena Maggie Małgorzata Manon Manuela Margaret Margarita Margot Maria María Mariana Marianne Marie Marilyn Marina Marion Marlene Marta Martha Martina Martine Mary Maryam Mathilde Megan Mei Melanie Melissa Mercedes Mia Michelle Mila Miriam Molly Monica Mónica Monika Monique Nadia Nadine Nancy Naomi Natalia Natalie Nathalie Ngozi Nicole Nina Nora Odile Olga Olivia Pamela Patricia Paula Pauline Petra Phyllis Pilar Priya Rachel Raquel Rebecca Regina Renate Renée Rita Roberta Rocío Rosa Rosemary Roxanne Ruth Sabine Sally Samantha Sandra Sara Sarah Seoyeon Sharon Sheila Shirley Silke Silvia Simone Sofia Sofía Sonia Sonja Sophia Sophie Stefanie Stella Stephanie Stéphanie Sunita Susan Susana Susanne Suzanne Svenja Sylvia Sylvie Tamara Tanja Tanya Tara Tatiana Teresa Thérèse Theresa Tiffany Tina Tracy Ulrike Ursula Ute Valentina Valeria Valérie Valerie Vanessa Vera Verónica Veronica Veronika Victoria Viktoria Virginia Virginie Vivian Wendy Xiu Yolanda Yuki Yvette Yvonne Zainab Zoe Zofia""",
    ("latin", "male"): """Aaron Adam Adebayo Adrian Adrián Ahmed Alan Albert Alberto Alejandro Alessandro Alex Alexander Alexandre Alfred Alfredo Ali Allan Allen Álvaro Amit Anders Andreas Andrés Andrew Andrzej Andy Ángel Anil Anthony Antoine Anton Antonio Arjun Armin Arnold Arthur Arturo Axel Barry Benjamin Ben Benoît Bernard Bernd Bernhard Björn Bob Boris Brandon Brian Bruce Bruno Bryan Byron Carl Carlos Cédric César Charles Chidi Chris Christian Christoph Christophe Christopher Claude Colin Craig Curtis Damian Daniel Darren Dave David Dean Deepak Denis Dennis Derek Didier Diego Dieter Dietmar Dirk Dominik Dominique Donald Douglas Duncan Dylan Earl Eduardo Edward Edwin Emil Emilio Emmanuel Emre Enrique Eric Éric Erich Erik Ernest Ernesto Ernst Ethan Étienne Eugene Fabian Federico Felipe Felix Félix Fernando Florian Francesco Francis Francisco François Franz Fred Frédéric Frederick Friedrich Fritz Gabriel Gareth Gary Geoffrey Georg George Georges Gerald Gérard Gerd Gerhard Gilbert Gilles Giovanni Giuseppe Glenn Gonzalo Gordon Graham Greg Gregory Guillaume Guillermo Günter Günther Gustav Guy Hans Hans-Peter Harald Harold Harry Haruto Hassan Hector Héctor Heinrich Heinz Helmut Hendrik Henri Henrik Henry Herbert Hermann Hiroshi Holger Horst Howard Hubert Hugh Hugo Hussein Ian Ibrahim Ignacio Igor Isaac Ivan Iván Jack Jacob Jacques Jaime Jakob Jakub James Jan Jason Javier Jeff Jeffrey Jens Jeremy Jérôme Jerry Jesse Jesús Jiho Jim Jimmy Joachim Joaquín Jochen Joe Joel Johan Johann Johannes John Johnny Jonas Jonathan Jörg Jorge José Josef Joseph Joshua Juan Jules Julian Julien Julio Jürgen Justin Kai Karl Karl-Heinz Keith Kenji Kenneth Kevin Khalid Klaus Kofi Konrad Krzysztof Kurt Kwame Kyle Lars Laurent Lawrence Leo León Leon Leonard Leonardo Lewis Liam Logan Lothar Louis Luc Luca Lucas Ludwig Luis Lukas Lutz Maciej Malcolm Manfred Manuel Marc Marcel Marcin Marco Marcos Marcus Marek Mario Mark Markus Martin Mateo Mathias Matteo Matthew Matthias Matthieu Maurice Max Maximilian Mehmet Michael Michał Michel Miguel Mike Milan Minh Minjun Mohamed Mohammed Moritz Muhammad Mustafa Nathan Neil Nicholas Nick Nicolas Nicolás Niels Nigel Niklas Noah Norbert Norman Olaf Oliver Olivier Olumide Omar Oscar Óscar Oskar Otto Pablo Pascal Patrick Paul Pavel Pedro Peter Phil Philip Philipp Philippe Phillip Pierre Piotr Qiang Rafael Rainer Ralf Ralph Ramón Raphaël Raúl Ravi Raymond Reinhard Rémi René Ricardo Richard Robert Roberto Rodrigo Roger Roland Rolf Ronald Roy Rubén Rudolf Russell Ryan Salvador Samuel Sanjay Santiago Scott Sean Sebastian Sebastián Sébastien Sergio Simon Sipho Stefan Stefano Stephan Stéphane Stephen Steve Steven Stuart Sven Takashi Ted Terry Thabo Theodor Theodore Thierry Thomas Thorsten Tim Timothy Tobias Todd Tom Tomás Tomasz Tony Torsten Travis Trevor Tyler Ulrich Uwe Vicente Victor Víctor Vijay Viktor Vincent Volker Walter Wayne Werner Wilhelm William Wojciech Wolfgang Xavier Yann Yusuf Yves Zachary""",
    ("cyrillic", "female"): """Александра Алина Алиса Алла Алёна Анастасия Ангелина Анна Антонина Анжела Валентина Валерия Варвара Василиса Вера Вероника Виктория Галина Дарья Диана Ева Евгения Екатерина Елена Елизавета Жанна Зинаида Зоя Инна Ирина Карина Кира Клавдия Кристина Ксения Лариса Лидия Любовь Людмила Маргарита Марина Мария Надежда Наталия Наталья Нина Оксана Олеся Ольга Полина Раиса Регина Римма Светлана София Софья Таисия Тамара Татьяна Ульяна Эльвира Юлия Яна""",
    ("cyrillic", "male"): """Александр Алексей Анатолий Андрей Антон Аркадий Арсений Артём Артур Богдан Борис Вадим Валентин Валерий Василий Виктор Виталий Владимир Владислав Всеволод Вячеслав Геннадий Георгий Герман Глеб Григорий Даниил Денис Дмитрий Евгений Егор Иван Игорь Илья Кирилл Константин Лев Леонид Максим Марк Матвей Михаил Никита Николай Олег Павел Пётр Роман Руслан Семён Сергей Станислав Степан Тимофей Тимур Фёдор Эдуард Юрий Яков Ярослав""",
    ("latin", "any"): """Hao Hui Jie Jing Lei Ling Wei Xin Yan Ying Yong""",
}
